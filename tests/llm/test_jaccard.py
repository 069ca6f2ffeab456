"""Tests for the Jaccard join, checked against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from lakerecon.llm import jaccard, minhash, queries
from lakerecon.llm.corpus import read_table
from tests.llm.support import documents, tokenize_words, generate_text, replace_words
from tests.support.results import collect_sorted_rows


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    def extract_ngrams(text):
        words = tokenize_words(text)
        return set(zip(*(words[offset:] for offset in range(5)))) or {
            tuple(words) or text or ""
        }

    ngram_sets = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    clusters, link_counts = {doc_id: {doc_id} for doc_id in ngram_sets}, dict.fromkeys(
        ngram_sets, 0
    )
    for left, right in combinations(ngram_sets, 2):
        intersection_size = len(ngram_sets[left] & ngram_sets[right])
        if 5 * intersection_size >= 4 * (
            len(ngram_sets[left]) + len(ngram_sets[right]) - intersection_size
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in ngram_sets
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return near and exact duplicates, a similarity chain, a shared passage and edge cases."""
    rng = Random(1)
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 60_000)
    variants = [
        replace_words(base_text, rng.sample(range(200), n % 7), f"v{n}x")
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 104])
        for start in range(0, 290, 10)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 70)} {generate_text(100 + n, 4 + n)}" for n in range(40)
    ]
    threshold_cases = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    edge_cases = [
        None,
        "",
        "",
        "?!",
        "...",
        "Two words",
        "two, WORDS!",
        "two",
        long_text,
        f"{long_text} and more",
    ]
    all_texts = [
        *variants,
        *[base_text] * 30,
        *chain,
        *shared_prefix_texts,
        *threshold_cases,
        *edge_cases,
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(all_texts)), all_texts))


@pytest.mark.parametrize("block_ngrams", [200_000, 4000])
def test_clusters_and_link_counts_match_brute_force(
    spark_at_scale, texts, block_ngrams
):
    docs = documents(
        spark_at_scale, [*texts.items(), *list(texts.items())[::9], (None, "two")]
    )
    joined = jaccard.jaccard_join(
        docs, jaccard.SimilarityConfig(block_ngrams=block_ngrams)
    )
    assert collect_sorted_rows(joined) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster(spark, texts):
    docs = documents(spark, [*texts.items(), *texts.items(), (None, "two")])
    deduplicated = jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(block_ngrams=4000)
    )
    representative_ids = sorted(
        {class_id for _, class_id, _ in brute_force_clusters(texts)}
    )
    assert deduplicated.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "two"),
        *((n, texts[n]) for n in representative_ids),
    ]


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record how many texts each join sends to the verification step."""
    verify, counts = jaccard._verify, []

    def count_and_verify(tiles, config):
        counts.append(tiles.count())
        return verify(tiles, config)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    return counts


def test_hot_bucket_is_not_split_by_candidates_from_other_buckets(spark, shipped):
    articles = [generate_text(n, 60) for n in range(1000)]
    reprints = [f"{article} {generate_text(-1, 60)}" for article in articles]
    notes = [
        f"{generate_text(-1, 60)} {generate_text(n, 12, 'sh')}" for n in range(200)
    ]
    joined = jaccard.jaccard_join(
        documents(spark, enumerate([*articles, *reprints, *notes]))
    )
    assert joined.filter("n_links > 0").isEmpty()
    assert shipped[0] < 12_000


def test_dense_cluster_is_counted_without_pairwise_verification(spark, shipped):
    docs = documents(
        spark, [(n, f"{generate_text(0, 150)} copy{n}") for n in range(3000)]
    )
    assert set(
        collect_sorted_rows(jaccard.jaccard_join(docs), "class_id", "n_links")
    ) == {(0, 2999)}
    assert shipped == [0]


def test_sample_document_clusters_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    expected = brute_force_clusters(
        dict(
            collect_sorted_rows(
                read_table(spark, input_dir, "documents"), "doc_id", "text"
            )
        )
    )
    assert collect_sorted_rows(queries.jaccard_join(spark, input_dir)) == expected


def test_empty_input_produces_no_clusters(spark):
    assert jaccard.jaccard_join(documents(spark, [])).isEmpty()


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert minhash.choose_banding(0.8, 0.9999, 192) == (31, 6)
    assert minhash.choose_banding(1.0, 0.99, 16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.9999, 16)


def test_collision_rate_at_threshold_matches_theoretical_recall():
    bands, band_rows = minhash.choose_banding(0.8, 0.9, 64)
    pairs = [
        generate_text(seed, num_words)
        for seed in range(1500)
        for num_words in (104, 84)
    ]
    hashes = minhash.compute_band_hashes(
        minhash.build_ngram_sets(pairs, 5), bands, band_rows
    )
    recall = np.mean((hashes[::2] == hashes[1::2]).any(axis=1))
    assert recall == pytest.approx(1 - (1 - 0.8**band_rows) ** bands, abs=0.02)
