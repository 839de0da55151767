import random

import pytest

from hirelake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from hirelake.llm.documents import CORPUS_TABLES
from hirelake.sources.tables import literal_table
from tests.compare import rows_of
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def make_benchmark(spark, items):
    table = literal_table(spark, items, CORPUS_TABLES["benchmark"])
    return with_clashing_columns(table).coalesce(1)


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("block_bytes", [2**20, 30_000])
def test_hits_match_brute_force_across_item_and_document_sizes(spark, block_bytes):
    rng = random.Random(0)
    sizes = [5, 9, 13, 20, 37, 90, 700] * 3
    items = [(n, random_text(("item", n), size)) for n, size in enumerate(sizes)]
    rows = []
    for n in range(150):
        words = random_text(n, rng.choice([0, 3, 200, 3000])).split()
        item_words = rng.choice(items)[1].split()
        offset = rng.choice([0, len(words) // 3, len(words)])
        words[offset:offset] = item_words[
            : round(len(item_words) * rng.choice([0.3, 0.55, 0.7, 1, 1]))
        ]
        rows.append((n, " ".join(words)))
    rows.append((150, f"{random_text('long', 150_000)} {items[0][1]} {items[3][1]}"))
    item_shingles = {item_id: shingles(text) for item_id, text in items}
    doc_shingles = {n: shingles(text) for n, text in rows}
    overlaps = [
        (n, i, len(doc_shingles[n] & item_shingles[i]) / len(item_shingles[i]))
        for n in doc_shingles
        for i in item_shingles
    ]

    documents = make_documents(spark, rows).coalesce(2)
    hits = find_contamination(
        documents, make_benchmark(spark, items), block_bytes=block_bytes
    )
    assert rows_of(hits.drop("digest")) == [row for row in overlaps if row[2] >= 0.5]


def test_drops_reformatted_items_and_preserves_edge_case_rows(either_session):
    question = "What is the boiling point of water at sea level, in degrees?"
    reformatted = "“WHAT is the boiling\n\npoint—of water (at sea\xa0level) in degrees”"
    items = [
        (1, question),
        (1, question),
        (None, "Two words"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    contaminated = [
        (50, f"{random_text(1, 99)} {reformatted}"),
        (None, question),
        (101, question),
    ]
    contaminated.append((51, "two words"))
    clean = [
        *edge_case_rows(),
        (52, "two words are fine"),
        (53, "what is the boiling point of oil"),
    ]
    documents = with_clashing_columns(
        make_documents(either_session, [*clean, *contaminated, contaminated[0]])
    )
    hits = find_contamination(
        documents.coalesce(2), make_benchmark(either_session, items)
    )

    report = contamination_report(documents, hits)
    flagged = [(n, True, 1, 1.0) for n in (50, 50, 51, 101, None)]
    assert rows_of(report.filter("contaminated")) == flagged
    assert report.count() == documents.count()
    expected = with_clashing_columns(make_documents(either_session, clean))
    assert rows_of(drop_contaminated(documents, hits)) == rows_of(expected)


def test_short_and_unspaced_items_are_found_inside_longer_documents(spark):
    # All questions and documents are synthetic.
    short = [
        "Photosynthesis",
        "Define entropy",
        "Capital of Peru?",
        "Who painted the Guernica?",
    ]
    unspaced = [
        "水在海平面的沸点是多少度？",
        "秘鲁的首都",
        "น้ำเดือดที่กี่องศา",
        "甲一，乙二，丙三，丁四，求和",
    ]
    items = [*enumerate(short + unspaced), (8, "define ENTROPY!")]
    rows = [
        (n, f"{random_text(n, 40 * n)} {text.upper()} {random_text(-n, 9)}")
        for n, text in items[:4]
    ]
    rows += [
        (n, f"{random_text(n, 40)} 请问{text.replace('，', ',')}请回答")
        for n, text in items[4:8]
    ]
    rows += [
        (20, "the capital of Chile is not in Peru"),
        (21, "智利的首都在海平面之上"),
    ]
    hits = find_contamination(make_documents(spark, rows), make_benchmark(spark, items))
    assert rows_of(hits.drop("digest")) == sorted(
        [(1, 8, 1.0), *[(n, n, 1.0) for n in range(8)]]
    )


def test_items_below_min_letters_warn_and_match_only_whole_documents(spark):
    documents = make_documents(
        spark, [(1, "thank you"), (2, "we thank you for all the fish")]
    )
    benchmark = make_benchmark(spark, [(1, "Thank you!"), (2, "")])
    with pytest.warns(UserWarning, match="1 of 2 benchmark items"):
        assert rows_of(find_contamination(documents, benchmark).select("doc_id")) == [
            (1,)
        ]
    assert find_contamination(documents, benchmark, min_letters=0).count() == 2
    assert find_contamination(documents, benchmark.limit(0)).isEmpty()
