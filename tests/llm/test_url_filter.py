"""URL rules and the blocked-host cascade, against plain string handling and sets."""

import pytest

from churnlab.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/")]


@pytest.mark.parametrize("most", [1 << 20, 0])
def test_cascade_is_exact(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MOST_BYTES", most)
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # so that many keys are mistaken at first
    df = spark.range(3000).selectExpr("if(id = 7, null, concat('h', id % 2500)) as host", "id as listed")
    wanted = spark.range(0, 3000, 3).selectExpr("concat('h', id) as name")
    got = url_filter.with_listed(df, "host", wanted).collect()
    assert len(got) == 3000
    assert all(r.listed == (r.host is not None and int(r.host[1:]) % 3 == 0) for r in got)


def test_pages(spark):
    urls = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/://y": ("x.com", "/fr/://y", "com/fr/", "allow"),
        "http://casino-a.com?x=/fr/": ("casino-a.com", "", None, "block"),
        "http://b.org": ("b.org", "", None, "allow"),
        "\nhttp://c.net/a\nb": ("c.net", "/a\nb", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    blocked = url_filter.hosts_naming(pages, ["casino"])
    got = url_filter.judge_pages(pages, RULES, blocked).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())
    assert url_filter.judge_pages(pages.limit(0), RULES, blocked).count() == 0
