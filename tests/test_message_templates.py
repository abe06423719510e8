"""Planted message templates are recovered, and every text equals its template but for the variable words."""

import random
from collections import Counter

from logtally.operators.message_templates import VARIABLE, message_templates, with_templates

# Made-up kinds of message; {} is a word that varies.
KINDS = ["timeout after {} ms", "user {} not found", "moved {} to {} now", "disk is full now", "{} failed for order {}", "no route to host {}", "mode slow for {}"]


def made_up_messages():
    draw = random.Random(5)
    name = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.choice([2, 7])))
    return [(kind, kind.format(name(), name())) for kind in KINDS for _ in range(200)]


def test_planted_templates_are_found(spark):
    messages = made_up_messages()
    odd = [None, "", "  ", "two  spaces", "lone", "lone"]
    frame = spark.createDataFrame([(t,) for _, t in messages] + [(t,) for t in odd], "text string")
    found = message_templates(spark, frame).collect()
    counts = Counter()
    for r in found:
        words, template = r.text.split(), r.template.split()
        assert len(words) == len(template) and all(t in (w, VARIABLE) for w, t in zip(words, template))
        counts[r.template] += r.log_count
    assert counts == {k.replace("{}", VARIABLE): 200 for k in KINDS} | {"": 2, "two spaces": 1, "lone": 2}
    rows = with_templates(frame, message_templates(spark, frame)).collect()
    assert Counter(r.template for r in rows if r.text is not None) == counts and len(rows) == len(messages) + len(odd)
    assert message_templates(spark, frame.where("false")).collect() == []


def test_words_of_few_values_and_unlike_single_words(spark):
    texts = [f"level {x} reached by {y}" for x in ("low", "high") for y in range(50)] + [f"w{k}" for k in range(30)]
    found = message_templates(spark, spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert Counter(r.template for r in found) == {"level low reached by <*>": 50, "level high reached by <*>": 50, "<*>": 30}
