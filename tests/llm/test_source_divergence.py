"""The audit of sources against a plain computation, on small tables made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetvitals.llm.source_divergence import audit_sources


def _audit(docs, least_documents=10, top=10):
    docs = [(text or "", lang or "", source or "") for text, lang, source in docs]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) for text, _, _ in docs]
    result = []
    for lang in {lang for _, lang, _ in docs}:
        own = [(source, words) for words, (_, lang_, source) in zip(terms, docs, strict=True) if lang_ == lang]
        kept = {term for term, n in Counter(term for _, words in own for term in set(words)).items() if n >= least_documents}
        counts = {None: Counter()} | {source: Counter() for source, _ in own}
        for source, words in own:
            counts[source].update(word for word in words if word in kept)
            counts[None].update(word for word in words if word in kept)
        shares = {
            source: {term: 1 + 10**9 * (count[term] + 2) // (sum(count.values()) + 2 * len(kept)) for term in kept}
            for source, count in counts.items()
        }

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for source in counts.keys() - {None}:
            p, q = shares[source], shares[None]
            values = {
                "pair": [(-sum(differ(p[t], shares[o][t]) for t in kept), o.encode(), o) for o in counts.keys() - {None, source}],
                "term": [(-differ(p[t], q[t]), t.encode(), t) for t in kept if counts[source][t] and p[t] > q[t]],
            }
            for part, items in values.items():
                ranked = sorted(items)[: top if part == "term" else None]
                result += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(ranked, 1)]
    return sorted(result)


def test_audit_equals_a_plain_computation(spark):
    chance = random.Random(5)
    words = ["the", "The", "of", "é", "É", "naïve", "x1y", "日本", "\U0001f600", "￮", "zeta", "_a_b", "ÀB", *(f"w{chr(97 + k)}" for k in range(20))]
    docs = []
    for _ in range(400):
        lang, source = chance.choice(["en", "de", None, "fr"]), chance.choice(["a", "b", "c", None, "", "d d"])
        docs.append((" ".join(chance.choices(words, k=chance.choice([0, 3, 60]), weights=[9, 3, *range(1, len(words) - 1)])), lang, source))
    docs += [(None, "en", "silent"), ("", "xx", "alone"), ("rare words only", "xx", "two"), ("the " * 200_000, "en", "long")]
    docs += docs[:50]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in docs], "text string, lang string, source string, term string, n int")
    for least, top in ((10, 10), (1, 3)):
        assert sorted(map(tuple, audit_sources(frame, least, top).collect())) == _audit(docs, least, top)


def test_empty_table_gives_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
