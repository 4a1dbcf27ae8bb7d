"""Properties of the pure-Python helpers, checked with Hypothesis."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.operators.filters import LEAF_OPS, Filter, FilterError, parse_filter
from logloom.streaming.rotating import split_lines

field_names = st.text(min_size=1, max_size=8)
literals = st.one_of(st.text(max_size=8), st.integers(-10**12, 10**12), st.booleans(),
                     st.floats(allow_nan=False, allow_infinity=False, width=32))


def leaves():
    comparison = st.builds(lambda op, f, v: Filter(op, f, v), st.sampled_from(["eq", "ne", "gt", "gte", "lt", "lte"]),
                           field_names, literals)
    text = st.builds(lambda f, v: Filter("contains", f, v), field_names, st.text(max_size=8))
    pattern = st.builds(lambda f, v: Filter("match", f, v), field_names, st.text(alphabet="ab .^$|0é", max_size=8))
    return st.one_of(comparison, text, pattern)


trees = st.recursive(
    leaves(),
    lambda kids: st.one_of(
        st.builds(lambda cs: Filter("and", children=tuple(cs)), st.lists(kids, max_size=3)),
        st.builds(lambda cs: Filter("or", children=tuple(cs)), st.lists(kids, max_size=3)),
        st.builds(lambda c: Filter("not", children=(c,)), kids),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(trees)
def test_filter_trees_survive_json(tree):
    again = parse_filter(tree.to_json())
    assert again == tree
    assert set(again.fields()) == {f.field for f in _leaves(tree)}


def test_unreadable_pattern_is_refused(spark):
    with pytest.raises(FilterError, match="unreadable pattern"):
        parse_filter({"op": "match", "field": "level", "value": "a{"})


def _leaves(f):
    if f.op in LEAF_OPS:
        yield f
    for c in f.children:
        yield from _leaves(c)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab\r\n", max_size=6), max_size=8))
def test_split_lines_does_not_depend_on_chunking(chunks):
    whole, rest = split_lines("", "".join(chunks))
    pieces, fragment = [], ""
    for c in chunks:
        done, fragment = split_lines(fragment, c)
        pieces += done
    assert pieces == whole and fragment == rest
    assert all("\n" not in line for line in pieces)
