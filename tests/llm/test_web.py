"""Web archives and main texts, on small made-up pages."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from wardflow.llm import warc, wrappers
from wardflow.session import run_dir

PAGES = "page_id long, url string, html string, digest string, host string"


def test_archives_round_trip_with_each_payload_stored_once(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "WARC/1.1\r\n\r\nx\r\n\r\n", 6: "a\nb" * 9000, 7: "<p>é</p>"}
    rows = [(i, None if i == 4 else f"http://h/{i}\n", t, "x", "y") for i, t in html.items()]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    for least, stored in ((0, {2: 1, 7: 1, 4: 3}), (5, {2: 1, 7: 1})):
        path = warc.write_archives(spark, pages, run_dir(spark, "archive-test"), least)
        records = warc.read_archives(spark, path)
        full = {r.page_id: r for r in warc.resolve_revisits(records).collect()}
        assert {r.page_id: r.refers_to for r in records.collect() if r.record_type == "revisit"} == stored
        assert records.where("payload is null").count() == len(stored)
        for i, text in html.items():
            data = (text or "").encode()
            assert (bytes(full[i].payload), full[i].payload_bytes) == (data, len(data))
            assert full[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_of_no_pages_and_of_pages_without_ids(spark):
    none = spark.createDataFrame([], PAGES)
    assert warc.read_archives(spark, warc.write_archives(spark, none, run_dir(spark, "archive-test"))).count() == 0
    odd = spark.createDataFrame([(None, None, "x", "", ""), (None, None, "x", "", ""), (3, "u", "x", "", ""), (3, "u", "x", "", "")], PAGES)
    back = warc.read_archives(spark, warc.write_archives(spark, odd, run_dir(spark, "archive-test")))
    assert [r.record_type for r in back.collect()] == ["response"] * 4


def page(menu: str, body: str, extra: str = "") -> str:
    return (f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t='</p><p>no';</script></head><body>"
            f"<header><h1>Site</h1></header><nav><ul><li><a>{menu}</a><li><a>b</a></ul></nav><!-- <p>no</p> -->"
            f"<div class='ad'>buy</div>{body}{extra}<footer>&copy; x</footer>")


@pytest.mark.parametrize(("html", "text"), [
    (page("a", "<article><h1>T&amp;T</h1><p>one <b>t</b>wo<br>three<p>four</article>"), "T&T one two three four"),
    (page("c", "<article><p>x</p><div class='comments'><p>me too</p></div></article>", "<aside>s</aside>"), "x"),
    (page("d", "<article><ul><li>1<li>2</ul><table><tr><td>3<td>4</table></article>", "<form>f<input></form>"), "1 2 3 4"),
    (page("e", "<article></article>"), ""), ("", ""), (None, ""),
])
def test_main_text(spark, html, text):
    rows = [(1, "http://h/1", html, "", ""), (2, "http://h/2", page("z", "<article><h1>other</h1><p>n</p></article>"), "", ""),
            (3, None, "<p>alone", "", "")]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark, spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: text, 2: "other n", 3: "alone"}


def test_wrapper_folds_repeats_and_marks_options():
    pages = [f"<div><h2>{k}</h2>" + "<p>x</p><p>y</p>" * k + ("<hr><table><tr><td>t</table>" if k == 2 else "") + "</div>" for k in (1, 2, 3)]
    joined = wrappers.page_wrapper(list(wrappers.blocks(pages[0])))
    for other in pages[1:]:
        joined = wrappers._merge(joined, wrappers.page_wrapper(list(wrappers.blocks(other))))
    div = joined[3][0]
    assert [(k[0], k[1], k[2]) for k in div[3]] == [("h2", False, False), ("p", False, True), ("table", True, False)]
    assert div[3][0][3][0][3] is None


def test_a_host_without_article_elements_keeps_what_differs_between_its_pages(spark):
    rows = [(k, "http://h/", f"<div>Welcome</div><div><p>text {k}</p></div>", "", "") for k in range(4)]
    got = wrappers.main_texts(spark, spark.createDataFrame(rows, PAGES).withColumn("extra", F.lit(1)))
    assert {r.page_id: r.text.split()[-2:] for r in got.collect()} == {k: ["text", str(k)] for k in range(4)}


def test_pages_of_one_host_may_have_different_layouts(spark):
    bodies = {1: ("<article><p>one</article>", "one"), 2: ("<div><p>two</p></div>", "two"), 3: ("<main><p>three</main>", "three")}
    rows = [(k, None, page("a", body), "", "") for k, (body, _) in bodies.items()]
    got = {r.page_id: r.text for r in wrappers.main_texts(spark, spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {k: text for k, (_, text) in bodies.items()}


@pytest.mark.parametrize(("html", "text"), [
    ("<body class='has-sidebar'><p>long text</p><div class='sidebar'>s</div></body>", "long text"),
    ("<article class='post comments-open'><p>text</p><div class='comments'><p>me too</p></div></article>", "text"),
    ("<div class='with-nav'><article><h1>T</h1><p>text</p></article></div>", "T text"),
    ("<article><h1>T</h1><div class='entry no-ads'><p>text</p></div></article>", "T text"),
    ("<p>by me</p><div class='content has-sidebar'><p>long text</p></div>", "by me long text"),
])
def test_class_words_do_not_hide_the_main_text(html, text):
    found = list(wrappers.blocks(html))
    assert wrappers.main_text(found, wrappers.slots(wrappers.page_wrapper(found))) == text
