import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from hirelake.operators import tiles
from hirelake.plans.models import (
    occupations,
    pay_estimate,
    queries,
    roles,
    segments,
    titles,
    topics,
)
from hirelake.plans.rates.income import priced_vacancies
from hirelake.sources.tables import literal_table
from hirelake.sqltext import load_sql
from tests.compare import (
    assert_same_table,
    explain_plan,
    rows_of,
    run_sql,
    evaluate_expression,
)

# Synthetic job market: titles, skills and typical pay for each occupation.
OCCUPATION_PROFILES = {
    "kitchen": (
        ["Повар", "Старший ПОВАР (вахта)", "Cook"],
        ["соусы", "гриль", "меню", "ножи"],
        40e3,
    ),
    "software": (
        ["Программист", "Senior developer"],
        ["python", "git", "sql", "linux"],
        160e3,
    ),
    "delivery": (
        ["Курьер", "Courier 🚀"],
        ["маршруты", "скутер", "карта", "посылки"],
        25e3,
    ),
}


@pytest.fixture(scope="module")
def market(spark):
    """Build vacancies for three occupations, with pay outliers, label noise and two blank rows."""
    rng, rows = random.Random(0), []
    for vac_id in range(900):
        occupation = rng.choice(list(OCCUPATION_PROFILES))
        job_titles, skills, typical_pay = OCCUPATION_PROFILES[occupation]
        required_skills = rng.sample(skills, 2)
        text = f"Нужны <b>{', '.join(required_skills)}</b>. {rng.choice(['Опыт работы', 'Стаж от года'])}"
        income = (
            typical_pay
            * rng.choices([rng.uniform(0.9, 1.1), 0, 0.005, 100], [80, 18, 1, 1])[0]
        )
        label = rng.choices([occupation, None, "kitchen"], [75, 20, 5])[0]
        rows.append(
            (
                vac_id,
                occupation,
                rng.choice(job_titles),
                text,
                required_skills,
                label,
                income,
                "Ломск",
                vac_id % 7,
            )
        )
    rows.append((-1, None, "", None, None, None, -1.0, None, None))
    rows.append((-2, None, "🚀", "", [None, ""], None, 0.0, "", 99))
    schema = (
        "vac_id bigint, trade string, vac_name string, vac_requirements string, "
        "key_skills array<string>, role_label string, income double, area_name string, "
        "employer_id bigint"
    )
    return literal_table(spark, rows, schema).selectExpr(
        "*",
        "vac_id AS vac_outid",
        "vac_id AS detail_id",
        "vac_requirements AS description_html",
    )


def test_imputed_pay_is_close_to_typical_occupation_pay(market, tmp_path):
    pdf = (
        pay_estimate.estimate_incomes(market, str(tmp_path))
        .join(market, "vac_id")
        .toPandas()
    )
    imputed = pdf[pdf.split == "unpaid"].dropna(subset="trade")
    typical_pay = imputed.trade.map(
        lambda occupation: OCCUPATION_PROFILES[occupation][2]
    )
    assert len(pdf) == 902 and (pdf.estimated_income > 0).all()
    assert np.log(imputed.estimated_income / typical_pay).abs().mean() < 0.1


def test_predicts_correct_roles_for_unlabelled_descriptions(market, tmp_path):
    pdf = (
        roles.predict_roles(market, str(tmp_path)).join(market, "detail_id").toPandas()
    )
    assert len(pdf) == 902 and pdf.predicted_role.isin(OCCUPATION_PROFILES).all()
    assert (pdf.predicted_role == pdf.trade).sum() == 900


def test_each_occupation_forms_one_cluster(market):
    df = occupations.with_occupation(market).join(
        market.select("vac_id", "trade"), "vac_id"
    )
    pairs = df.groupBy("trade", "occupation").count().toPandas()
    assert pairs["count"].sum() == 902
    assert len(pairs.dropna()) == pairs.dropna().occupation.nunique() == 3


def test_top_topic_term_is_occupation_skill_not_boilerplate(market):
    pdf = topics.with_topics(market, topics=5).join(market, "vac_id").toPandas()
    assert sorted(pdf[pdf.topic.isna()].vac_id) == [-2, -1]
    assert all(
        row.topic_terms[0] in OCCUPATION_PROFILES[row.trade][1]
        for row in pdf.dropna().itertuples()
    )


@pytest.fixture(scope="module")
def many_trades(spark):
    """Build vacancies for 1,000 synthetic occupations with two titles and eight unique terms each."""
    terms_sql = "transform(sequence(0, 5), i -> concat('w', id % 1000, 'x', (id div 2000 + i) % 8))"
    return spark.range(24_000, numPartitions=3).selectExpr(
        "id AS vac_id",
        "id % 1000 AS trade",
        "concat(if(id div 1000 % 2 = 0, 'title', 'synonym'), id % 1000) AS vac_name",
        f"concat('Stock phrase ', array_join({terms_sql}, ' ')) AS vac_requirements",
    )


def test_thousand_occupations_each_form_one_cluster(many_trades):
    df = occupations.with_occupation(many_trades).join(many_trades, "vac_id")
    pairs = df.select("trade", "occupation").distinct().toPandas()
    assert len(pairs) == pairs.occupation.nunique() == 1000


def test_occupations_match_brute_force_when_vocabularies_overlap(
    either_session, monkeypatch
):
    monkeypatch.setattr(tiles, "_TILE_MEMBERS", 3)
    # Each synthetic occupation has two titles sharing 7 of their 10 words (vocabulary size 200).
    rng, counts = random.Random(0), np.zeros((300, 200), int)
    for occupation_id in range(150):
        words = rng.sample(range(200), 13)
        for title, word_ids in (
            (2 * occupation_id, words[:10]),
            (2 * occupation_id + 1, words[3:]),
        ):
            counts[title, word_ids] = rng.choices(range(8, 20), k=10)
    counts = counts[np.argsort(-counts.sum(axis=1))]
    rows = [
        (
            100 * title + n,
            f"title{title:03}",
            " ".join(f"w{w}x" for w in np.flatnonzero(freqs > n)),
        )
        for title, freqs in enumerate(counts)
        for n in range(freqs.max())
    ]
    norms = np.linalg.norm(counts, axis=1)
    cosine_similarities = np.tril(counts @ counts.T / np.outer(norms, norms), -1)
    expected = []
    for title, row in enumerate(cosine_similarities):
        expected.append(
            expected[row.argmax()] if row.max() >= 0.6 else f"title{title:03}"
        )

    schema = "vac_id bigint, vac_name string, vac_requirements string"
    actual_df = occupations.with_occupation(literal_table(either_session, rows, schema))
    pairs = sorted(actual_df.select("base_title", "occupation").distinct().collect())
    assert [occupation for _, occupation in pairs] == expected


def test_assigns_topic_to_every_vacancy_with_large_vocabulary(many_trades, monkeypatch):
    monkeypatch.setattr(topics, "_PASSES", 2)
    assert topics.with_topics(many_trades, topics=3).dropna().count() == 24_000


def test_small_table_topic_path_avoids_join_and_matches_large_table_path(
    market, monkeypatch
):
    monkeypatch.setattr(topics, "_PASSES", 2)
    no_join_df = topics.with_topics(market, topics=3)
    assert "Join" not in explain_plan(no_join_df)
    monkeypatch.setattr(topics, "is_small", lambda df: False)
    assert sorted(no_join_df.collect()) == sorted(
        topics.with_topics(market, topics=3).collect()
    )


@pytest.mark.parametrize(
    "last_id, expected",
    [(4, [(1, "a я"), (4, "a")]), (1, [(1, "a a я")])],
    ids=["unique", "twice"],
)
def test_vocabulary_filter_drops_only_out_of_vocabulary_words(
    either_session, last_id, expected
):
    rows = [
        (1, "t", ["я", "x", "a"]),
        (2, "t", []),
        (3, "t", ["x"]),
        (last_id, "t", ["y", "a"]),
    ]
    texts_df = literal_table(
        either_session, rows, "vac_id bigint, base_title string, words array<string>"
    )
    vocabulary_df = literal_table(
        either_session, [("a",), ("я",), ("unused",)], "word string"
    )
    matched_df, unmatched_df = topics.filter_to_vocabulary(texts_df, vocabulary_df)
    assert (
        rows_of(matched_df.selectExpr("vac_id", "array_join(sort_array(words), ' ')"))
        == expected
    )
    assert rows_of(unmatched_df.select("vac_id")) == [(2,), (3,)]


def test_pooling_preserves_all_texts_and_is_independent_of_partitioning(
    spark, at_scale
):
    def collect_pools(session, num_partitions):
        texts_df = session.range(500, numPartitions=num_partitions).selectExpr(
            "id AS vac_id", "string(id % 3) AS base_title", "array(string(id)) AS words"
        )
        return topics.pool_texts_by_title(texts_df).collect()

    baseline = collect_pools(spark, 1)
    assert baseline == collect_pools(at_scale, 7)
    assert sum(len(pool.words) for pool in baseline) == 500


def join_with_sql_result(df, query, data_dir):
    return df.toPandas().merge(
        run_sql(query, data_dir).to_pandas(), validate="one_to_one"
    )


def test_pay_model_outperforms_median_baseline_on_test_set(spark, larger_dir, tmp_path):
    estimates_df = queries.missing_pay_estimate(spark, larger_dir, str(tmp_path))
    pdf = join_with_sql_result(estimates_df, load_sql("priced_vacancies"), larger_dir)
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert ((pdf.split == "unpaid") == (pdf.income <= 0)).all()
    assert (test.vac_outid % 5 == 0).all() and (train.vac_outid % 5 != 0).all()
    assert np.isfinite(np.log(pdf.estimated_income)).all()

    error = np.log(test.estimated_income / test.income).abs().mean()
    baseline_error = np.log(train.income.median() / test.income).abs().mean()
    assert error < 0.6 * baseline_error
    metrics = json.loads((tmp_path / "evaluation.json").read_text())
    assert metrics["test_error"] == pytest.approx(error, 1e-3)
    assert metrics["baseline_error"] == pytest.approx(baseline_error, 1e-3)


def test_role_classifier_is_accurate_on_test_set(spark, larger_dir, tmp_path):
    predictions_df = queries.vacancy_role_classifier(spark, larger_dir, str(tmp_path))
    pdf = join_with_sql_result(
        predictions_df, "SELECT detail_id, role_label FROM vacancy_details", larger_dir
    )
    test = pdf[pdf.split == "test"]
    accuracy = (test.predicted_role == test.role_label).mean()
    assert accuracy > 0.8
    assert set(pdf.predicted_role) <= set(pdf[pdf.split == "train"].role_label)
    metrics = json.loads((tmp_path / "evaluation.json").read_text())
    assert metrics["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("learn", "rows_of", "answer", "wrong"),
    [
        (pay_estimate.estimate_incomes, priced_vacancies, "income", 123.0),
        (
            roles.predict_roles,
            lambda data: data.table("vacancy_details"),
            "role_label",
            "other",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    awkward, tmp_path, learn, rows_of, answer, wrong
):
    original_df = rows_of(awkward)
    corrupted_df = original_df.withColumn(
        answer, when(col("vac_outid") % 5 == 0, wrong).otherwise(col(answer))
    )
    expected_df = learn(original_df, str(tmp_path / "first"), features=1024).drop(
        "split"
    )
    actual_df = learn(corrupted_df, str(tmp_path / "second"), features=1024).drop(
        "split"
    )
    assert_same_table(expected_df.toArrow(), actual_df.toArrow())


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir", "awkward_dir"])
def test_employers_form_six_segments_with_low_within_cluster_variance(
    request, spark, folder
):
    pdf = queries.employer_segments(spark, request.getfixturevalue(folder)).toPandas()
    features = pdf[["paid_share"]].assign(
        size=np.log(pdf.vacancy_count), pay=np.log(pdf.avg_income)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert sorted(set(pdf.segment)) == list(range(6))
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (3, 3), (20, 6)])
def test_employers_with_identical_features_share_a_segment(spark, distinct, used):
    incomes = [100.0] * 500 + [100.0 + 7 * step for step in range(distinct)]
    incomes_df = literal_table(
        spark, list(enumerate(incomes)), "employer_id bigint, income double"
    )
    pdf = segments.segment_employers(incomes_df).toPandas()
    assert pdf.segment.nunique() == used
    assert pdf.groupby("avg_income").segment.nunique().max() == 1


def test_extracts_grade_and_normalized_base_title(spark):
    cases = {
        "Ведущий\xa0ПРОДАВЕЦ-КАССИР 🚀 (проект Икс)": ("lead", "продавец кассир"),
        " Стажёр: C++ developer без опыта": ("trainee", "c++ developer"),
        "Младшии\N{COMBINING BREVE} электромонтёр 2/2, частичная занятость": (
            "junior",
            "электромонтер",
        ),
        "Повар в ночную смену / помощник": (None, "повар"),
        "Старшина": (None, "старшина"),
        "Ведущий": ("lead", "ведущий"),
        "": (None, ""),
    }
    parsed = struct(titles.grade("t"), titles.base_title("t"))
    assert evaluate_expression(
        spark, "t string", [(t,) for t in cases], parsed
    ) == list(cases.values())


def test_clustering_merges_translated_titles_and_separates_occupations(
    spark, larger_dir
):
    pdf = queries.canonical_job_titles(spark, larger_dir).toPandas()
    occupation_by_title = dict(zip(pdf.base_title, pdf.occupation))
    assert (
        pdf.vac_id.is_unique
        and len(pdf) == run_sql("FROM vacancies", larger_dir).num_rows
    )
    assert (
        occupation_by_title["sales manager"]
        == occupation_by_title["менеджер по продажам"]
    )
    assert (
        occupation_by_title["backend developer"] == occupation_by_title["программист"]
    )
    assert (
        occupation_by_title["логист и смежные направления"]
        == occupation_by_title["логист"]
    )
    unrelated_titles = ("программист", "повар", "бухгалтер", "курьер", "рекрутер")
    assert len({occupation_by_title[title] for title in unrelated_titles}) == 5
    assert pdf.occupation.nunique() < 30


def test_topics_align_with_employer_role_labels(spark, larger_dir):
    pdf = queries.requirement_topics(spark, larger_dir).toPandas()
    assert (
        pdf.vac_id.is_unique
        and len(pdf) == run_sql("FROM vacancies", larger_dir).num_rows
    )
    assert np.allclose(np.stack(pdf.topic_mix).sum(axis=1), 1)
    role_labels = run_sql(
        "SELECT vac_id, role_label FROM vacancies JOIN vacancy_details USING (vac_outid)",
        larger_dir,
    )
    counts = pdf.merge(role_labels.to_pandas()).groupby(["topic", "role_label"]).size()
    assert counts.groupby("topic").max().sum() / counts.sum() > 0.6
