import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subflow.llm.infilling import Marks, fill_in_middle, put_back, rearrange, restore, unit_places

MARKS = Marks().checked()
# Made-up texts: marks, pieces of marks, several bytes a character, nothing.
ODD = ["", "a", "<P>", "x<S>y", "half a <M", "P> half", "İé \U0001f600 ab1c", "one two  three\n" * 3_000, "\0  ", None]


def plain_example(doc_id: int, text: str) -> tuple:
    """The same example from lists of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, chosen, suffix_first = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if suffix_first % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_examples_equal_joined_parts_and_come_back(spark):
    texts = [text for _ in range(40) for text in ODD]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, form string")
    found = sorted(restore(fill_in_middle(docs)).collect())
    assert [tuple(r)[:-1] for r in found] == [plain_example(i, text or "") for i, text in enumerate(texts)]
    assert [r.restored for r in found] == [text or "" for text in texts]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "'some words here' as text")
    forms = dict(fill_in_middle(docs, seed=7, percent=50, spm_percent=50).groupBy("form").count().collect())
    assert abs(forms["plain"] - 2_000) < 200 and abs(forms["psm"] - forms["spm"]) < 200


def test_missing_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id int, text string")
    rows = restore(fill_in_middle(docs)).collect()
    assert len(set(rows)) == 2 and {r.restored for r in rows} == {"a b c"}
    assert restore(fill_in_middle(docs.limit(0))).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab<>PSM é\U0001f600", max_size=40), st.data())
def test_any_cut_comes_back(text, data):
    if any(mark in text for mark in Marks()):
        return
    stored = text.encode()
    places = unit_places(stored).tolist()
    first, second = sorted((data.draw(st.sampled_from(places)), data.draw(st.sampled_from(places))))
    for form in ("psm", "spm"):
        assert put_back(bytes(rearrange(stored, first, second, form, MARKS)), form, MARKS) == stored


def test_marks_that_text_could_complete_are_refused():
    for marks in (Marks("aa", "b", "c"), Marks("<P>", "<P>", "<M>"), Marks("", "b", "c")):
        with pytest.raises(ValueError):
            marks.checked()
