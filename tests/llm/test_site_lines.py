"""Boilerplate lines against counts in plain dictionaries."""

import random
from collections import Counter

from lakeprofile.llm.near_duplicates import without_near_duplicates
from lakeprofile.llm.site_lines import without_site_boilerplate


def plain(rows, ratio, min_pages):
    pages = Counter(host for _, host, _ in rows)
    held = Counter((host, line) for _, host, text in rows for line in set((text or "").split("\n")))
    found = {}
    for i, host, text in rows:
        if text is None or host is None:
            found[i] = text
            continue
        drop = {x for (h, x), n in held.items() if h == host and x.strip(" \t\n\r\x0b\x0c") and n >= min_pages and n > ratio * pages[host]}
        found[i] = "\n".join(x for x in text.split("\n") if x not in drop)
    return found


def test_equal_to_plain_counts(spark):
    rows = [(i, "a" if i % 3 else "b", f"Menu\nown line {i}\n\n" + ("Contact\nContact\n" if i % 5 == 0 else "") + "  ") for i in range(60)]
    rows += [(60, None, "Menu\nx"), (61, "a", None), (62, "a", ""), (63, "c", "Menu"), (64, "a", "Menu"), (65, "a", "menu\r\nMenu ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' as host", "'y' as boilerplate")
    for ratio, min_pages in ((0.5, 5), (0.1, 5), (0.1, 15)):
        result = without_site_boilerplate(docs, "source", ratio=ratio, min_pages=min_pages)
        assert result.columns == [*docs.columns, "dropped_lines"]
        assert {r.doc_id: r.text for r in result.collect()} == plain(rows, ratio, min_pages)
    assert without_site_boilerplate(docs.limit(0), "source").count() == 0


def test_copied_documents_keep_their_text(spark):
    """Invented pages of one host: a third are copies of one text, a third edited copies of another; all have a menu."""
    chance = random.Random(1)

    def lines():
        return [" ".join(f"w{chance.randrange(10**6)}" for _ in range(20)) for _ in range(10)]

    copied, edited = lines(), lines()
    texts = [copied] * 30 + [[*edited[:i], f"{edited[i]} edit{n}", *edited[i + 1 :]] for n in range(30) for i in [n % 10]] + [lines() for _ in range(30)]
    docs = spark.createDataFrame([(i, "a", "\n".join(["Menu", *x])) for i, x in enumerate(texts)], "doc_id long, source string, text string")
    shortened = without_site_boilerplate(docs, "source")
    assert {r.doc_id: r.text for r in shortened.collect()} == {i: "\n".join(x) for i, x in enumerate(texts)}
    assert sorted(r.doc_id for r in without_near_duplicates(shortened).collect()) == [0, 30, *range(60, 90)]


def test_small_hosts_lose_their_boilerplate(spark):
    """Invented pages: three of ten, and two of four, have a menu."""
    rows = [(i, host, ("Menu\n" if i < menus else "") + " ".join(f"{host}{i}w{n}" for n in range(20))) for host, size, menus in (("a", 10, 3), ("b", 4, 2)) for i in range(size)]
    found = without_site_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"), "source").collect()
    assert {(r.source, r.doc_id): r.text for r in found} == {(host, i): text.removeprefix("Menu\n") for i, host, text in rows}


def test_clashing_and_unhashable_columns(spark):
    pages = spark.sql("SELECT concat('Menu\\nText of page ', id, ' ', id * 7) AS text, 'a.org' AS source, map('k', id) AS dropped_lines, array(id) AS lines FROM range(20)")
    found = without_site_boilerplate(pages)
    assert found.columns == ["text", "source", "lines", "dropped_lines"]
    assert [tuple(r) for r in found.select("dropped_lines").distinct().collect()] == [(1,)] and found.where("text LIKE 'Menu%'").count() == 0
