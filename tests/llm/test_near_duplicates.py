import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hirelake.llm import linking
from hirelake.llm.near_duplicates import NearDuplicates
from hirelake.llm.tfidf import TERM_DTYPE
from hirelake.llm.weighted_minhash import weighted_samples
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text((seed, position), 1) + "0"
    return " ".join(words)


def brute_force_clusters(rows):
    """Assign each document to a cluster using all-pairs weighted Jaccard similarity."""
    term_freqs = {}
    for _, text in rows:
        words = text.lower().split()
        term_freqs[text] = Counter(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {s: 2 - math.log(n) / math.log(len(term_freqs)) for s, n in doc_freqs.items()}
    weights = {
        text: Counter({s: (1 + math.log(n)) * idf[s] for s, n in counts.items()})
        for text, counts in term_freqs.items()
    }
    clusters = {n: {n} for n, _ in rows}
    for (left_id, left_text), (right_id, right_text) in combinations(rows, 2):
        left, right = weights[left_text], weights[right_text]
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap and overlap >= 0.8 * (left.total() + right.total() - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, min(members), n != min(members)) for n, members in clusters.items()
    )


@pytest.mark.parametrize("size", [3, 40, 1000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    left = np.empty(size, TERM_DTYPE)
    left["shingle"], left["weight"] = np.arange(size), rng.integers(1000, 9000, size)
    right = left.copy()
    right["weight"] = rng.integers(1000, 9000, size)
    right = right[size // 3 :]
    overlap = np.minimum(left["weight"][size // 3 :], right["weight"]).sum()
    similarity = overlap / (left["weight"].sum() + right["weight"].sum() - overlap)
    collision_rate = (
        weighted_samples(left, 4000) == weighted_samples(right, 4000)
    ).mean()
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force(either_session):
    footer, texts = random_text("footer", 25), []
    for group in range(12):
        text = random_text(group, 60 + 15 * group)
        for variant in range(8):
            texts.append(f"{text} {footer}")
            # Derive each variant from the previous one so most clusters are linked transitively.
            text = apply_random_edits(text, (group + variant) % 6, (group, variant))
    texts += [
        footer,
        texts[0].upper(),
        texts[9].replace(" ", "\n "),
        "wee one",
        "WEE one",
        "wee",
    ]
    texts += [
        f"{texts[20]} {texts[20]}",
        random_text(3, 50),
        "la " * 50,
        "la " * 60,
        "la " * 5,
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = brute_force_clusters(rows)
    assert 20 < sum(is_duplicate for *_, is_duplicate in expected) < 80
    result = NearDuplicates.of(make_documents(either_session, rows).coalesce(3))
    assert rows_of(result.classes()) == expected


def test_large_cluster_near_threshold_is_exact_with_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_with_vectors = linking._with_vectors

    def spy_with_vectors(pairs, nodes):
        pair_counts.append(pairs.count())
        return original_with_vectors(pairs, nodes)

    monkeypatch.setattr(linking, "_with_vectors", spy_with_vectors)
    rng, texts = random.Random(0), [random_text("base", 150)]
    for variant in range(300):
        words = texts[0].split()
        for position in rng.sample(range(len(words)), 1 + variant % 4):
            words[position] = rng.choice(["the", "of", f"own{variant}"])
        texts.append(" ".join(words))
    # Each of these matches only a variant that is itself below the threshold for all other texts.
    texts += [apply_random_edits(text, 1, 0) for text in texts[4:40:4]]
    rows = list(
        enumerate([*texts, *(random_text(n, 6) for n in range(2 * len(texts)))])
    )
    assert rows_of(
        NearDuplicates.of(make_documents(spark, rows)).classes()
    ) == brute_force_clusters(rows)
    assert len(pair_counts) > 2 and sum(pair_counts) < 15 * len(texts)


def test_deduplication_keeps_one_unchanged_row_per_cluster_with_edge_cases(spark):
    base_text = random_text("near", 200)
    null_id_text = random_text("only nulls", 200)
    extra = [
        (None, base_text),
        (201, apply_random_edits(base_text, 1, 1)),
        (201, apply_random_edits(base_text, 1, 2)),
        (202, base_text),
    ]
    extra += [
        (None, null_id_text),
        (None, null_id_text),
        (None, apply_random_edits(null_id_text, 1, 1)),
    ]
    extra += [(203, "new start " + edge_case_rows()[11][1])]
    documents = with_clashing_columns(
        make_documents(spark, [*edge_case_rows(), *extra])
    ).coalesce(2)
    result = NearDuplicates.of(documents)

    duplicates = rows_of(result.classes().filter("is_duplicate").drop("is_duplicate"))
    assert duplicates == [(1, 0), (202, 201), (203, 11), (None, 0), (None, 201)]
    deduplicated = rows_of(result.keep_one())
    assert [row[0] for row in deduplicated] == [
        0,
        *range(2, 12),
        100,
        101,
        101,
        201,
        None,
        None,
    ]
    assert set(deduplicated) <= set(rows_of(documents))
