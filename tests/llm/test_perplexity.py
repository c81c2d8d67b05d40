"""Tests for the saved n-gram model against a dictionary-based Kneser-Ney reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from pixledger.llm.count_tables import (
    Shard,
    merge_packets,
    open_volume,
    encode_packets,
    writing_volume,
)
from pixledger.llm.perplexity import NgramModel, estimate_discounts, train_model
from pixledger.llm.queries import language_model_scores
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_documents, read_sample_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = [
                0,
                *estimate_discounts(
                    *(Counter(counts.values())[n] for n in range(1, 5))
                ),
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == ("begin",) else 1
                )
            counts = lower_order_counts

    def grams(self, text):
        padded = ["begin"] * (self.order - 1) + tokens(text)
        return zip(*(padded[start:] for start in range(self.order)))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            (count - discounts[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )

    def score(self, text):
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


def generate_skewed_text(seed):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])


def test_packets_preserve_large_keys_and_counts():
    input_rows = np.array(
        [[2**32 - 1, 0, 2**32 - 1, 7], [1, 2**32 - 1, 1, 0], [2**50, 1, 3, 0]]
    )
    merged = merge_packets(encode_packets(input_rows, 2, 3)["packet"], 2)
    assert merged.tolist() == [[0, 7, 2**32 - 1], [2**32 - 1, 0, 1], [1, 0, 2**50 + 3]]


@pytest.mark.parametrize("order, trained", [(1, 200), (3, 200), (4, 200), (3, 0)])
def test_scores_match_reference_model(spark, tmp_path, order, trained):
    corpus = [
        *make_edge_case_documents(50),
        (1, "w1 w2 w1 " * 30_000),
        *((n, generate_skewed_text(n)) for n in range(220)),
    ]
    reference = ReferenceNgramModel([text for _, text in corpus[:trained]], order)
    for context in (("begin",) * (order - 1), (b"w1",) * (order - 1)):
        words = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)

    train_model(
        documents(spark, corpus[:trained]),
        f"{tmp_path}/model",
        order,
        shard_bytes=60_000,
    )
    model = NgramModel.load(f"{tmp_path}/model")
    scored_df = documents(spark, corpus).select(
        "text", model.score(col("text")).alias("found")
    )
    actual = rows(scored_df, "text", "found.n_tokens", "found.score")
    assert len(actual) == len(corpus)
    mapped_shard = next(open_volume(model.table(order).path(0)).shards())
    assert not any(array.flags.owndata for array in mapped_shard if array.size)
    for text, n_tokens, score in actual:
        assert (n_tokens, score) == (
            len(tokens(text)),
            pytest.approx(reference.score(text), rel=1e-9),
        )


def test_volume_lookup_handles_varying_shard_sizes(tmp_path):
    sizes = [3, 0, 70_000, 300, 0]
    shard_ids = np.repeat(np.arange(len(sizes)), sizes)
    hashes, missing_hashes = np.random.default_rng(0).integers(
        2**64, size=(2, len(shard_ids)), dtype=np.uint64
    )
    counters = np.stack([np.arange(len(shard_ids)) << 33, shard_ids])
    with writing_volume(path := str(tmp_path / "volume")) as add_shard:
        for shard_id, size in enumerate(sizes):
            add_shard(
                Shard.build(
                    hashes[shard_ids == shard_id],
                    counters[:, shard_ids == shard_id],
                    np.arange(size),
                )
            )
    matched, _, actual_counters = open_volume(path).find(shard_ids, hashes)
    assert len(matched) == len(shard_ids) and np.array_equal(actual_counters, counters)
    assert not len(
        open_volume(path).find(
            np.arange(len(missing_hashes)) % len(sizes), missing_hashes
        )[0]
    )


def test_multi_stage_shuffle_to_many_shards_in_few_volumes_preserves_scores(
    spark, tmp_path
):
    corpus = [(n, generate_skewed_text(n)) for n in range(60)]
    reference = ReferenceNgramModel([text for _, text in corpus], 3)
    docs = documents(spark, corpus)
    model = train_model(
        docs,
        f"{tmp_path}/model",
        shard_bytes=sum(len(text) for _, text in corpus) // 10,
        volumes=3,
    )
    assert (
        model.table(3).spans() == [9, 3, 1]
        and len(list((tmp_path / "model/3-grams").iterdir())) == 3
    )
    for text, score in rows(docs.select("text", model.score(col("text"))["score"])):
        assert score == pytest.approx(reference.score(text), rel=1e-9)


def test_sample_token_counts_and_scores(spark, sample):
    texts = dict(read_sample_texts(sample))
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    counts = Counter(token for doc_id in train_ids for token in tokens(texts[doc_id]))
    total = counts.total()
    actual = rows(language_model_scores(spark, sample))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *stats, baseline_score, _, _ in actual:
        token_counts = [counts[token] for token in tokens(texts[doc_id])]
        assert stats == [
            doc_id not in train_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        ]
        assert baseline_score == pytest.approx(
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in token_counts
            )
        )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0
