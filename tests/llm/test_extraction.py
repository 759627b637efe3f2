"""Main text of pages made up for the test, in several layouts of one host."""

from tallybus.llm.extraction import extract_main_text


def texts(spark, pages):
    rows = [(k, f"https://news.example.com/{k}", f"<html><body>{html}</body></html>") for k, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_a_page_without_the_hosts_article_element_keeps_its_text(spark):
    pages = [f"<nav>Home</nav><article><p>Story {k}</p></article>" for k in range(19)]
    assert texts(spark, [*pages, "<nav>Home</nav><div><p>Story 19</p></div>"]) == [f"Story {k}" for k in range(20)]


def test_what_repeats_in_plain_elements_is_the_template(spark):
    pages = [f"<div>Home News Contact</div><div><p>Story <b>{k}</b></p></div><div>All rights reserved</div>" for k in range(12)]
    assert texts(spark, [*pages, pages[0]]) == [*(f"Story {k}" for k in range(12)), "Story 0"]


def test_a_wrapper_named_after_its_sidebar_is_kept(spark):
    page = '<div class="{}"><div class="sidebar">Other {}</div><{}>Story {}</{}></div>'
    pages = [page.format(wrap, k, tag, k, tag) for k, (wrap, tag) in enumerate([("has-sidebar", "article"), ("has-sidebar", "div"), ("sidebar-layout", "main")] * 2)]
    assert texts(spark, pages) == [f"Story {k}" for k in range(6)]


def test_articles_keep_paragraphs_that_pages_share(spark):
    """Two of a host's four pages share a paragraph; menus, null and empty pages, and copies.  All pages are made up."""
    page = "<html><body><div class='top'><p>Home News Shop</p></div><{0} class='text'>{1}</{0}><div><p>All rights reserved</p></div></body></html>"
    shared = "<p>The same notice was read out in both towns.</p>"
    own = [f"<p>Story number {k} is told here.</p><p>It ends after {k} days.</p>" for k in range(4)]
    pages = []
    for host, tag in (("a.example", "article"), ("b.example", "div")):
        pages += [(host, page.format(tag, own[k] + shared * (k < 2))) for k in range(4)]
    pages += [("a.example", None), ("a.example", ""), pages[0]]
    rows = [(k, f"https://{host}/{k}", html) for k, (host, html) in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = [f"Story number {k} is told here. It ends after {k} days." + " The same notice was read out in both towns." * (k < 2) for k in range(4)]
    assert [found[k] for k in range(11)] == [*story, *story, "", "", story[0]]
