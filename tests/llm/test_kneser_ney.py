"""Test the sharded Kneser-Ney model against the textbook recursion. All text is synthetic."""

import math
import random
import string
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wardflow.llm import kneser_ney
from wardflow.llm.kneser_ney import (
    compute_modified_discounts,
    score_texts,
    train_ngram_model,
)
from wardflow.llm.ngrams import MARKS
from wardflow.llm.parcels import pack, unpack

BEGIN, END, REPEAT, TITLE, CAPITALS = range(5)


def tokenize_text(text):
    words = [word.decode() for word in (text or "").encode().split()]
    for first, second, word in zip([None, None, *words], [None, *words], words):
        stem = word.rstrip(".,;:!?")
        if first == second == word:
            yield REPEAT
            continue
        if stem != stem.lower():
            yield TITLE if stem.istitle() else CAPITALS
        yield from filter(None, [stem.lower(), word[len(stem) :]])
    yield from [END] * bool(words)


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text) if ngram[-1] != REPEAT
        )
        for n in range(order, 0, -1):
            counts_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[n] = compute_modified_discounts(
                *(counts_of_counts[count] for count in range(1, 5))
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            counts = lower_order_counts
        self.unseen = 1 + math.comb(counts_of_counts[1], 2) // (counts_of_counts[2] + 1)

    def grams(self, text):
        padded = [BEGIN] * (self.order - 1) + list(tokenize_text(text))
        return list(zip(*(padded[i:] for i in range(self.order))))

    def probability(self, ngram):
        vocab_size = len(self.following[()]) + self.unseen
        lower_order_prob = self.probability(ngram[1:]) if ngram[1:] else 1 / vocab_size
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (discounted_count + backoff_mass * lower_order_prob) / counts.total()

    def log_probability(self, text):
        return sum(
            n * math.log(self.probability(g))
            for g, n in Counter(self.grams(text)).items()
        )


def generate_sentences(seed, n_words):
    return ". ".join(
        map(str.capitalize, generate_text(seed, n_words).split(". "))
    ).replace("mi ", "MI, ")


def test_computes_discounts_from_counts_of_counts():
    assert compute_modified_discounts(100, 50, 20, 10) == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert compute_modified_discounts(3, 0, 0, 0).tolist() == [0, 0.5, 1, 1.5]


def test_pack_unpack_round_trip():
    values = np.array([0, 255, 256, 0xFFFE, 0xFFFF, 0x10000, 2**64 - 1], np.uint64)
    first, second = unpack([pack([values, values[:0]]), pack([values[:2], values])])
    assert first.tolist() == [*values, 0, 255] and second.tolist() == values.tolist()


@pytest.mark.parametrize(("order", "tokens"), [(2, 10**6), (3, 300), (4, 10**6)])
def test_scores_match_reference_model(spark, monkeypatch, order, tokens):
    monkeypatch.setattr(kneser_ney, "SIZING_SHARE", 1.0)
    monkeypatch.setattr(kneser_ney, "SCORING_PARTS", 2)
    train_texts = [
        *(generate_sentences(n, n) for n in range(80)),
        None,
        "",
        "so so so so ?! ...",
    ]
    train_texts += [" ".join(f"ka lo w{n}" for n in range(2_500))] if order == 3 else []
    model = train_ngram_model(documents(spark, train_texts), order, tokens)
    reference = ReferenceKneserNey(train_texts, order)
    context = reference.grams(train_texts[9])[4][:-1]
    vocab = [*reference.following[()]]
    unseen_mass = reference.unseen * reference.probability((*context, "unknown"))
    assert sum(
        reference.probability((*context, token)) for token in vocab
    ) == pytest.approx(1 - unseen_mass)

    texts = [*EDGE_CASE_TEXTS, train_texts[30], generate_text(0, 40, "bb")]
    texts += [generate_sentences(n, 40) for n in range(90, 99)]
    texts = {(-3) ** i: text for i, text in enumerate(texts, 18)}
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    actual = score_texts(documents(spark, [], rows), model, tokens).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        n for n in texts if reference.grams(texts[n])
    )
    for doc_id, n_tokens, log_probability in actual:
        assert n_tokens == len(reference.grams(texts[doc_id]))
        assert log_probability == pytest.approx(
            reference.log_probability(texts[doc_id]), rel=1e-4
        )


def test_skewed_context_is_sharded_without_word_id_collisions(spark):
    words = list(map("".join, product(string.ascii_lowercase[:17], repeat=4)))
    random.Random(0).shuffle(words)
    train_texts = [" of ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    model = train_ngram_model(documents(spark, train_texts), order=4)
    count_rows = model.parcels.filter(f"kind = {kneser_ney._COUNTS}").collect()
    hot_key_counts = [
        (unpack([row.parcel])[0] == len(MARKS)).sum() for row in count_rows
    ]
    assert (
        sum(hot_key_counts) > 80_000 and max(hot_key_counts) < sum(hot_key_counts) / 6
    )

    texts = [" of ".join(words[:5]), " of ".join(words[5:0:-1])]
    scores = score_texts(documents(spark, texts), model).collect()
    actual = [row.log_probability for row in sorted(scores)]
    assert actual[0] > actual[1] + 10
    expected = map(ReferenceKneserNey(train_texts, 4).log_probability, texts)
    assert actual == pytest.approx(list(expected), rel=1e-4)
