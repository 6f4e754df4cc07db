"""The language model against a plain one that holds everything in dictionaries."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tessera.llm import language_model
from tessera.llm.batches import text_groups
from tessera.llm.language_model import score_texts, train_katz_model
from tests.llm.texts import ODD_TEXTS, documents, lower, prose, words

START, END = object(), object()


class PlainKatz:
    def __init__(self, texts: list[str | None]):
        self.pairs: dict = defaultdict(Counter)
        self.words: Counter = Counter()
        for text in texts:
            tokens = words(lower(text or "")) + [END]
            self.words.update(tokens)
            for before, token in zip([START, *tokens], tokens):
                self.pairs[before][token] += 1
        self.total = sum(self.words.values()) + 0.5 * (len(self.words) + 1)
        times = Counter(n for c in self.pairs.values() for n in c.values())
        rest = 6 * times[6] / max(1, times[1])
        self.factor = {}
        for r in range(1, 6):
            share = (r + 1) * times[r + 1] / (r * times[r]) if times[r] else 0
            factor = (share - rest) / (1 - rest) if rest < 1 else 0
            self.factor[r] = factor if 0 < factor < 1 else 1 - 0.5 / r

    def own(self, token) -> float:
        return (self.words[token] + 0.5) / self.total

    def probability(self, before, token) -> float:
        after = self.pairs.get(before)
        if not after:
            return self.own(token)
        whole = sum(after.values()) + (0 if min(after.values()) <= 5 else 0.5)
        shares = {t: n * self.factor.get(n, 1) / whole for t, n in after.items()}
        if token in shares:
            return shares[token]
        return (1 - sum(shares.values())) / (1 - sum(map(self.own, after))) * self.own(token)

    def score(self, text: str | None) -> tuple:
        tokens = words(lower(text or "")) + [END]
        base = sum(math.log10(self.own(t)) for t in tokens)
        score = sum(math.log10(self.probability(b, t)) for b, t in zip([START, *tokens], tokens))
        return len(tokens), sum(t in self.words for t in tokens), base, score


TEXTS = [prose(i, 30 + 40 * i, 60) for i in range(12)] + ODD_TEXTS + [prose(3, 150, 60)] * 5 + ["one and only " * 30]


@pytest.mark.parametrize("common_words,shard_tokens", [(1 << 20, 4_000_000), (20, 100)])
def test_equals_plain_model(spark, monkeypatch, common_words, shard_tokens):
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 10)
    train, other = TEXTS[::2] + TEXTS[-3:], [*TEXTS, "unheard of words", prose(99, 200, 90)]
    plain = PlainKatz(train)
    model = train_katz_model(documents(spark, train).repartition(3), common_words=common_words, shard_tokens=shard_tokens)
    assert (model.tokens, model.types) == (sum(plain.words.values()), len(plain.words))
    found = {r.doc_id: r for r in score_texts(documents(spark, other).repartition(3), model).collect()}
    assert len(found) == len(other)
    for i, text in enumerate(other):
        n_tokens, n_known, base, score = plain.score(text)
        assert (found[i].n_tokens, found[i].n_known) == (n_tokens, n_known)
        assert found[i].base_score == pytest.approx(base) and found[i].score == pytest.approx(score)


def test_probabilities_add_up():
    plain = PlainKatz(TEXTS)
    for before in list(plain.pairs)[:40]:
        total = sum(plain.probability(before, t) for t in plain.words) + plain.probability(before, "never seen")
        assert total == pytest.approx(1)


def test_repeated_rows_missing_ids_and_no_training(spark):
    docs = documents(spark, ["a b", "a b", None]).selectExpr("cast(null as long) as doc_id", "text")
    model = train_katz_model(docs.limit(0))
    rows = score_texts(docs, model).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3] and all(r.score == 0 and r.n_known == 0 for r in rows)
    assert score_texts(docs.limit(0), train_katz_model(docs)).collect() == []


def test_texts_of_a_batch_are_copied_group_by_group():
    texts = pa.array([None, "", *["some words " * 20_000] * 100])
    tracemalloc.start()
    rows = [row for group in text_groups(texts) for row in group.rows]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == list(range(102))
    assert most < texts.nbytes / 3
