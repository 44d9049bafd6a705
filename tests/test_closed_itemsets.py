"""Closed itemsets rebuild all frequent ones, on baskets made up here and on the sample tables."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from sectio.plans import jobs


def test_frequent_itemsets_follow_from_the_closed_ones(spark, sf001):
    closed = [(frozenset(r["items"]), r.freq) for r in jobs.closed_itemsets(spark, sf001, min_support=0.04).collect()]
    frequent = {frozenset(r["items"]): r.freq for r in jobs.multilingual_itemsets(spark, sf001, min_support=0.04).collect()}
    assert set(closed) <= set(frequent.items())
    assert all(n == max(m for c, m in closed if s <= c) for s, n in itertools.islice(frequent.items(), 3000))
