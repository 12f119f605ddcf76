"""The page reader on small pages made up for the tests."""

import pytest

from forkcast.sources.review_html import pager_count, read_page, stars_from_title, user_key_from_href


def author(uid):
    return (f'<ul class="user-passport-info"><li><a class="user-display-name" '
            f'href="/user_details?userid={uid}">N.</a></li></ul>')


def review(stars):
    return f'<div class="review-content"><div class="i-stars rating-large" title="{stars} star rating"></div></div>'


def page(*blocks, pager="Page 1 of 3", extra=""):
    head = f'<div class="page-of-pages arrange_unit"> {pager} </div>' if pager is not None else ""
    return f"<html><body>{head}{extra}<ul>{''.join(blocks)}</ul></body></html>"


READERS = ["scan", "parser"]


@pytest.mark.parametrize("reader", READERS)
def test_pairs_in_order(reader):
    p = read_page(page(author("a1"), review("4.0"), author("b2"), review("4.5")), reader=reader)
    assert [(r["position"], r["user_key"], r["stars"]) for r in p["ratings"]] == [(1, "a1", 4), (2, "b2", 4)]
    assert p["pager_count"] == 3 and p["has_pager"]


@pytest.mark.parametrize("reader", READERS)
def test_script_and_comment_markup_is_ignored(reader):
    decoy = ('<script>var t = \'<ul class="user-passport-info"></ul><div class="review-content"></div>\';</script>'
             '<!-- <div class="review-content"></div> -->')
    p = read_page(page(author("a1"), review("5.0"), extra=decoy), reader=reader)
    assert p["n_authors"] == 1 and p["n_reviews"] == 1 and len(p["ratings"]) == 1


@pytest.mark.parametrize("reader", READERS)
def test_anonymous_author_stops_the_page(reader):
    ghost = '<ul class="user-passport-info"><li><span class="ghost-qype-user">Former member</span></li></ul>'
    p = read_page(page(author("a1"), review("3.0"), ghost, review("2.0"), author("c3"), review("1.0")),
                  reader=reader)
    assert p["anonymous"] and not p["unknown_author"]
    assert [r["user_key"] for r in p["ratings"]] == ["a1"]


@pytest.mark.parametrize("reader", READERS)
def test_malformed_pages_yield_nothing(reader):
    unknown = '<ul class="user-passport-info"><li>someone</li></ul>'
    assert read_page(page(unknown, review("3.0")), reader=reader)["ratings"] == []
    assert read_page(page(author("a"), review("3.0"), review("2.0")), reader=reader)["unequal"]
    many = [x for i in range(21) for x in (author(f"u{i}"), review("4.0"))]
    p = read_page(page(*many), reader=reader)
    assert p["too_many"] and p["ratings"] == []


@pytest.mark.parametrize("reader", READERS)
def test_classes_match_as_tokens(reader):
    near = '<ul class="user-passport-info-extra"><li></li></ul>'
    p = read_page(page(near, author("a1"), review("4.0")), reader=reader)
    assert p["n_authors"] == 1


@pytest.mark.parametrize("reader", READERS)
def test_no_pager(reader):
    p = read_page(page(author("a1"), review("4.0"), pager=None), reader=reader)
    assert not p["has_pager"] and p["pager_count"] is None


def test_field_rules():
    assert user_key_from_href("/user_details?userid=AbC") == "AbC"
    assert user_key_from_href("/u?x=1=2") == "1"
    assert user_key_from_href("/nothing") is None
    assert stars_from_title("4.5 star rating") == 4
    assert stars_from_title("") is None
    assert pager_count("Page 2 of 17") == 17
    assert pager_count("Page 2 of many") is None
    assert pager_count("Page 2") is None


@pytest.mark.parametrize("reader", READERS)
def test_anonymous_author_can_be_skipped(reader):
    ghost = '<ul class="user-passport-info"><li><span class="ghost-qype-user">Former member</span></li></ul>'
    html = page(author("a1"), review("3.0"), ghost, review("2.0"), author("c3"), review("1.0"))
    p = read_page(html, reader=reader, on_anonymous="skip")
    assert [(r["position"], r["user_key"]) for r in p["ratings"]] == [(1, "a1"), (3, "c3")]
