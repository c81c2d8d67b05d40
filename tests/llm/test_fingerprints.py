"""Tests for document fingerprints, which hash a multiset of paragraphs."""

import struct
from hashlib import blake2b

import pytest
from pyspark.sql.functions import col

from pixledger.llm.fingerprints import update_fingerprint, fingerprint, likeness
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

SIMILAR_TEXTS = [
    "a\nb",
    "b\n\na\n",
    "a\nb\na",
    "a b",
    "a",
    "a\n" * 65_537,
    "a\n" * 65_536,
    "\n",
]


def generate_paragraphs(seeds):
    return "\n".join(generate_text(seed, 8) for seed in seeds)


@pytest.mark.parametrize("texts", [[], SIMILAR_TEXTS])
def test_fingerprints_match_iff_paragraph_multisets_match(spark, texts):
    corpus = texts and [*make_edge_case_documents(), *enumerate(texts)]
    result = rows(documents(spark, corpus).select("text", fingerprint("text")))
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), digest)
        for text, digest in result
    }
    assert len(result) == len(corpus) and len(pairs) == len(dict(pairs)) == len(
        set(dict(pairs).values())
    )


def test_fingerprint_equals_sum_of_paragraph_vectors(spark):
    def hash_to_vector(paragraph):
        digest = blake2b(paragraph.encode()).digest()
        return *struct.unpack("<4Q", digest[:32]), *(
            2 * int(bit) - 1 for bit in f"{int.from_bytes(digest[32:]):0256b}"
        )

    text = generate_paragraphs([*range(2500), 7, 7])
    sums = [sum(lane) for lane in zip(*map(hash_to_vector, text.split("\n")))]
    expected = struct.pack("<4Q256h", *(lane % 2**64 for lane in sums[:4]), *sums[4:])
    assert rows(documents(spark, [(1, text)]).select(fingerprint("text"))) == [
        (expected,)
    ]


def test_incremental_update_matches_full_recompute(spark):
    cases = [
        (
            generate_paragraphs(range(5000)),
            generate_paragraphs([9000, 9001]),
            generate_paragraphs([0]),
            generate_paragraphs([9001, *range(1, 5000), 9000]),
        ),
        (None, "a", None, "a"),
        ("a\nb", "", "b\na", None),
    ]
    edits = spark.createDataFrame(
        cases, "before string, inserted string, deleted string, after string"
    )
    updated = update_fingerprint(fingerprint("before"), col("inserted"), col("deleted"))
    assert rows(edits.select(updated == fingerprint("after"))) == [(True,)] * 3


def test_likeness_approximates_paragraph_jaccard_similarity(spark):
    cases = [
        (
            n,
            generate_paragraphs(range(60)),
            generate_paragraphs(range(n, n + 60)),
            (60 - n) / (60 + n),
        )
        for n in (0, 5, 20, 40, 60)
    ]
    cases += [(61, None, "", 1.0), (62, "", "a", 0.0)]
    pairs = spark.createDataFrame(cases, "n int, a string, b string, shared double")
    for _, jaccard, estimate in rows(
        pairs.select("n", "shared", likeness(fingerprint("a"), fingerprint("b")))
    ):
        assert 0 <= estimate <= 1 and estimate == pytest.approx(
            jaccard, abs=0 if jaccard == 1 else 0.12
        )
