"""Identifiers written in groups; all numbers are made up for the test."""

import random
import re
import time

from lakeworks.llm import personal_data


def test_numbers_in_groups_are_candidates():
    text = "card number 4111 1111 1111 1112 12 27, phone 555 123 4567. Or (555) 123-4567, 5551234567 42 times, room 12 34"
    found = [(personal_data.KINDS[m["kind"]], m["value"], m["pattern"]) for m in personal_data.mentions(text, [])]
    assert found == [("card", "4111 1111 1111 1112", "card number"), ("phone", "555 123 4567", "27, phone"),
                     ("phone", "(555) 123-4567", "4567. or"), ("phone", "5551234567", "(555) 123-4567,")]


def test_fixed_patterns_on_random_text():
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for letters in ("a@.", "a@.-_ é", "12.", "025. x"):
        for _ in range(4000):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(30)))
            expected = [(m.start(), 0, m.end()) for m in email.finditer(text)]
            expected += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
            assert [span for span in personal_data.base_spans(text) if span[1] < 2] == sorted(expected)


def test_long_texts_take_time_in_proportion():
    start = time.process_time()
    for text in ("a" * 1_000_000 + " @", "@" + "x" * 1_000_000, "5" * 1_000_000, "1.1.1." + "5" * 5000, "9" * 25 + " 1" * 300_000,
                 "a@b.cc " * 100_000 + "12345678 " * 1000):
        personal_data.mentions(text, personal_data.base_spans(text))
    assert time.process_time() - start < 60
