"""Boilerplate lines of made-up pages."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subflow.llm import boilerplate


def page(lines):
    return "<html><script>x<p>y</script><!-- <p>gone -->" + "".join(f"<p class='a'>{line}</p>" for line in lines) + "</html>"


def test_lines_common_on_their_own_site_go(spark):
    rows = [(i, f"https://Big.example/{i}", page(["menu", f"text <b>{i}</b>", "menu", "rare" if i < 2 else "some" if i < 4 else "-"])) for i in range(30)]
    rows += [(100 + i, f"http://small.example/{i}", page(["menu", f"own {i}"])) for i in range(2)]
    rows += [(150, "http://single.example/", page(["menu"]))]
    rows += [(200, None, page(["menu"])), (201, "no url", page(["menu"])), (202, "http://big.example/x", None), (None, "http://big.example/y", "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    assert (found[0].text, found[0].n_lines, found[0].n_dropped) == ("text 0\nrare", 4, 2)
    assert found[2].text == "text 2\nsome" and found[9].text == "text 9"
    assert found[100].text == "own 0" and found[150].text == "menu"  # one page is too few to tell
    assert found[200].text == found[201].text == "menu"
    assert found[202].text == found[None].text == ""
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 20, 1_000])
def test_pages_equal_those_of_a_plain_count(spark, monkeypatch, parts):
    monkeypatch.setattr(boilerplate, "PARTS", parts)
    rng = random.Random(parts)
    sites = [rng.choices(["a.example", "b.example", "c.example", None], [60, 30, 5, 1])[0] for _ in range(400)]
    lines = [[f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 12))] for _ in sites]
    pages = Counter(sites)
    seen = Counter((site, line) for site, own in zip(sites, lines, strict=True) for line in set(own))
    expected = {
        i: [x for x in own if not site or seen[site, x] < 2 or seen[site, x] <= 0.1 * pages[site]]
        for i, (site, own) in enumerate(zip(sites, lines, strict=True))
    }
    rows = [(i, site and f"http://{site}/{i}", page(own)) for i, (site, own) in enumerate(zip(sites, lines, strict=True))]
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = boilerplate.drop_boilerplate(docs).collect()
    assert {r.page_id: r.text for r in found} == {i: "\n".join(own) for i, own in expected.items()}
    assert all(r.n_lines - r.n_dropped == len(expected[r.page_id]) for r in found)


@pytest.mark.parametrize("piece", ["<!--", "<", "<script ", "<p ", "</script ", "<p title='", "\n", "-->", "<style></style>"])
def test_a_megabyte_of_broken_tags_takes_seconds(spark, piece):
    page = spark.range(1).select(F.repeat(F.lit(piece), 1_000_000 // len(piece)).alias("html"))
    before = time.monotonic()
    page.select(boilerplate.page_lines(F.col("html"))).collect()
    assert time.monotonic() - before < 20
