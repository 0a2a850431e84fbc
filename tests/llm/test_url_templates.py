"""Path templates of long and repeated URLs."""

from __future__ import annotations

from tillroll.llm import url_filter
from tillroll.llm.url_filter import judge_urls


def _templates(spark, urls):
    return [r.template for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
            .orderBy("page_id").collect()]


def test_copies_of_a_long_url_take_one_level(spark, monkeypatch):
    levels = []
    keep = url_filter.written
    monkeypatch.setattr(url_filter, "written", lambda df, purpose: levels.append(purpose) or keep(df, purpose))
    path = "".join(f"/s{i}" for i in range(1000))
    assert _templates(spark, ["http://a.org" + path] * 2) == [path] * 2
    assert len(levels) == 2  # the parsed pages, and one level


def test_a_trap_of_ever_longer_paths_takes_few_levels(spark, monkeypatch):
    levels = []
    keep = url_filter.written
    monkeypatch.setattr(url_filter, "written", lambda df, purpose: levels.append(purpose) or keep(df, purpose))
    lengths = [3, 20, 21, 40, 100, 300]
    found = _templates(spark, ["http://a.org" + "/next" * n for n in lengths])
    assert [t.count("/") for t in found] == lengths and found[0] == "/next" * 3
    assert len(levels) <= 1 + url_filter.SINGLE_LEVELS + 5


def test_short_paths_are_judged_segment_by_segment(spark):
    urls = [f"http://a.org/{kind}/{i}/view" for kind in ("news", "shop") for i in range(60)] + ["http://a.org/news", "http://a.org"]
    assert set(_templates(spark, urls)) == {"/news/*/view", "/shop/*/view", "/news", ""}
