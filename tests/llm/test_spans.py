"""Spans beside many others, and numbers of unusual length; all data is made up for the tests."""

from __future__ import annotations

import random
import time

from recordkit.llm import personal_data, spans


def test_outside_equals_a_plain_comparison():
    chance = random.Random(4)
    for _ in range(300):
        some = [[("k", a, a + chance.randint(1, 9)) for a in (chance.randint(0, 60) for _ in range(chance.randint(0, 9)))] for _ in range(2)]
        kept = []
        for span in some[0]:
            if all(span[2] <= a or b <= span[1] for _, a, b in [*some[1], *kept]):
                kept.append(span)
        assert spans.outside(*some) == kept


def test_many_spans_take_little_time():
    began = time.time()
    found, taken = [("a", 10 * i, 10 * i + 4) for i in range(200_000)], [("b", 20 * i, 20 * i + 2) for i in range(200_000)]
    assert len(spans.outside(found, taken)) == 100_000
    assert time.time() - began < 10


def test_an_address_may_have_any_number_of_zeros():
    zeros = "0" * 5000
    assert personal_data.strict_spans(f"{zeros}10.1.{zeros}.255") == [("ip", 0, 10_009)]
    assert personal_data.strict_spans(f"{zeros}256.1.2.3") == []
