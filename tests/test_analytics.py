"""Test statistics and models against brute-force, row-level reference implementations."""

from __future__ import annotations

import bisect
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulsemart.analytics import (
    comparisons,
    regression,
    segments,
    spellings,
    themes,
    weighting,
)
from pulsemart.queries import analytics, answers_sql, star_sql
from pulsemart.queries.answers_sql import CONFORMED_REMOTE
from pulsemart.queries.reports_sql import WITH_WORK, WITH_WORK_AND_DEMOGRAPHICS
from pulsemart.sources.tables import read_survey
from pulsemart.surveys import REMOTE_WORK, TECH_SURVEY
from tests import sample_data
from tests.comparison import collect_sorted_rows, fetch_sql_rows

REGRESSION_FILTER = "wellbeing IS NOT NULL AND weekly_hours BETWEEN 1 AND 80"
HOURS_SQL = answers_sql.number("hours_worked_per_week")
AGE_SQL = answers_sql.number("age")


def create_star_schema_by_hours(spark, wellbeing_by_hours, copies=10):
    work_rows = [
        {"work_id": h, "work_mode": "Remote", "weekly_hours": h}
        for h in wellbeing_by_hours
    ]
    fact_rows = [
        {"work_id": h, "wellbeing": w} for h, w in wellbeing_by_hours.items()
    ] * copies
    return sample_data.star(spark, dim_work=work_rows, fact_wellbeing=fact_rows)


def test_hours_breakpoint_matches_exhaustive_search(spark, data_dir):
    points_by_mode = defaultdict(list)
    points_sql = f"SELECT work_mode, weekly_hours, wellbeing FROM {WITH_WORK} WHERE {REGRESSION_FILTER}"
    for mode, *point in fetch_sql_rows(data_dir, points_sql):
        points_by_mode[mode].append(point)
    expected = {}
    for mode, points in points_by_mode.items():
        hours, wellbeing = np.array(points).T
        fits = []
        for knot in range(1, 81):
            if min(len(set(hours[hours < knot])), len(set(hours[hours > knot]))) >= 2:
                design = np.column_stack(
                    [np.ones_like(hours), hours, np.maximum(hours - knot, 0)]
                )
                (_, slope, slope_change), (rss,), *_ = np.linalg.lstsq(
                    design, wellbeing
                )
                fits.append((rss, knot, slope, slope + slope_change))
        if fits and len(points) >= 30:
            expected[mode] = pytest.approx((len(points), *min(fits)[1:]))
    actual = analytics.hours_threshold_fit(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_finds_breakpoint_between_observed_hours(spark):
    star = create_star_schema_by_hours(
        spark, {h: 8 - 0.1 * max(h - 44, 0) for h in (20, 30, 40, 50, 60)}
    )
    assert regression.find_hours_breakpoint(star).first()[2:] == pytest.approx(
        (44, 0, -0.1)
    )


@pytest.mark.parametrize("slope", [0, -0.07])
def test_linear_data_selects_smallest_candidate_breakpoint(spark, slope):
    star = create_star_schema_by_hours(
        spark, {h: 9 + slope * h for h in (11, 23, 40, 57, 60)}
    )
    assert regression.find_hours_breakpoint(star).first()[2:] == pytest.approx(
        (24, slope, slope)
    )


def test_correlation_with_constant_is_null(spark):
    star = create_star_schema_by_hours(spark, {30: 6.67, 50: 6.67}, copies=7)
    assert collect_sorted_rows(regression.compute_hours_correlation(star)) == [
        (14, None)
    ]


def test_stress_gap_t_statistic_is_null_for_zero_variance(spark):
    star = sample_data.star(
        spark,
        dim_work=[{"work_id": 1}],
        dim_demographics=[
            {"demo_id": 4, "gender": "Female"},
            {"demo_id": 3, "gender": "Male"},
        ],
        fact_wellbeing=[{"work_id": 1, "demo_id": s, "stress": s} for s in (3, 4)] * 30,
    )
    assert collect_sorted_rows(comparisons.gender_stress_gap(star)) == [
        (None, None, 30, 30, 1.0, 0.0, None)
    ]


def test_regression_matches_row_level_least_squares(spark, data_dir):
    facts = fetch_sql_rows(
        data_dir,
        f"""SELECT 1, work_mode = 'Remote', work_mode = 'Hybrid', gender = 'Female', has_support,
            age_band IN ('46-55', '56-65', '65+'), weekly_hours - 40, wellbeing
        FROM {WITH_WORK_AND_DEMOGRAPHICS} WHERE {REGRESSION_FILTER}""",
    )
    expected = [(None, None, 0)] * 7
    if facts:
        values = np.nan_to_num(np.array(facts, dtype=float))
        design = values[:, :-1]
        coefficients, (rss,), *_ = np.linalg.lstsq(design, values[:, -1])
        std_errors = np.sqrt(
            rss / (len(facts) - 7) * np.diag(np.linalg.inv(design.T @ design))
        )
        expected = [
            pytest.approx((*pair, len(facts)))
            for pair in zip(coefficients, std_errors, strict=True)
        ]
    assert [
        row[1:] for row in analytics.wellbeing_factors(spark, data_dir).collect()
    ] == expected


def test_approx_dimension_sizes_are_within_five_percent(spark, data_dir):
    dimension_queries = {
        ("remote_work", "dim_work"): star_sql.DIM_WORK,
        ("remote_work", "dim_demographics"): star_sql.DIM_DEMOGRAPHICS,
        ("tech_survey", "dim_work"): star_sql.DIM_WORK_TECH,
        ("tech_survey", "dim_demographics"): star_sql.DIM_DEMOGRAPHICS_TECH,
    }
    row_counts = {
        s.dataset: read_survey(spark, data_dir, s).count()
        for s in (REMOTE_WORK, TECH_SURVEY)
    }
    estimates = analytics.approx_dimension_sizes(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        key: (
            row_counts[key[0]],
            pytest.approx(len(fetch_sql_rows(data_dir, sql)), rel=0.05),
        )
        for key, sql in dimension_queries.items()
    }


def test_hours_quantile_rank_error_is_within_one_percent(spark, data_dir):
    hours_by_industry = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT COALESCE(industry, 'Unknown'), list_sort(list({HOURS_SQL})) FROM remote_survey
            WHERE {HOURS_SQL} > 0 AND {HOURS_SQL} <= 80 GROUP BY ALL HAVING count(*) >= 30""",
        )
    )
    rows = analytics.approx_hours_quantiles(spark, data_dir).collect()
    assert {row.industry: row.n for row in rows} == {
        k: len(v) for k, v in hours_by_industry.items()
    }
    for industry, n, *quantiles in rows:
        hours = hours_by_industry[industry]
        for probability, value in zip((0.25, 0.5, 0.75, 0.9), quantiles, strict=True):
            tolerance = 0.01 * n + 1
            assert value in hours
            min_rank = hours.index(value) + 1
            max_rank = bisect.bisect(hours, value)
            assert min_rank - tolerance <= probability * n <= max_rank + tolerance


def test_stratified_sample_takes_up_to_thirty_rows_per_stratum(spark, data_dir):
    strata = fetch_sql_rows(
        data_dir,
        f"SELECT work_mode, industry, list(row_idx) FROM {CONFORMED_REMOTE} GROUP BY ALL",
    )
    samples_by_stratum = defaultdict(list)
    for row in analytics.stratified_response_sample(spark, data_dir).collect():
        samples_by_stratum[row.work_mode, row.industry].append(row)
    assert len(samples_by_stratum) == len(strata)
    for mode, industry, row_indices in strata:
        rows, sample_size = samples_by_stratum[mode, industry], min(
            30, len(row_indices)
        )
        assert sorted(row.draw_no for row in rows) == list(range(1, sample_size + 1))
        assert (
            len({row.row_idx for row in rows}.intersection(row_indices)) == sample_size
        )
        assert {(row.stratum_n, row.weight) for row in rows} == {
            (len(row_indices), len(row_indices) / sample_size)
        }


def test_stratified_sample_is_deterministic_and_has_no_position_bias(spark):
    responses = sample_data.responses(
        spark, [{"industry": str(i % 20)} for i in range(6000)]
    )
    sample_df = weighting.stratified_sample(responses)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        weighting.stratified_sample(responses.repartition(5))
    )
    bucket_counts = Counter(row.row_idx // 2000 for row in sample_df.collect())
    assert all(160 < bucket_counts[bucket] < 240 for bucket in range(3))


def test_raking_matches_row_level_iterative_proportional_fitting(spark, data_dir):
    respondents = fetch_sql_rows(
        data_dir, f"SELECT row_idx, gender, age_band FROM {CONFORMED_REMOTE} ORDER BY 1"
    )
    archive_facts = fetch_sql_rows(
        data_dir,
        "SELECT 0, gender, age_band FROM archive_fact JOIN archive_demographics USING (demo_id)",
    )
    weights = np.ones(len(respondents))
    for _, col_idx in itertools.product(range(50), (1, 2)):
        values = np.array([respondent[col_idx] for respondent in respondents])
        archive_counts = Counter(fact[col_idx] for fact in archive_facts)
        targets = {value: archive_counts[value] for value in set(values)}
        for value, target in targets.items():
            if weight_sum := weights[values == value].sum():
                weights[values == value] *= (
                    len(respondents) * target / sum(targets.values()) / weight_sum
                )
    assert collect_sorted_rows(analytics.raking_weights(spark, data_dir)) == [
        (*respondent, pytest.approx(weight))
        for respondent, weight in zip(respondents, weights, strict=True)
    ]


def test_segment_centroids_converge_and_are_ordered(spark, data_dir):
    rows = collect_sorted_rows(analytics.respondent_segments(spark, data_dir))
    assert [row[:4] for row in rows] == fetch_sql_rows(
        data_dir,
        f"SELECT row_idx, stress, balance, productivity FROM {CONFORMED_REMOTE} ORDER BY 1",
    )
    if rows:
        points, segment_ids, actual_centroids = np.hsplit(
            np.array([row[1:] for row in rows]), [3, 4]
        )
        labels = segment_ids.ravel().astype(int) - 1
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert actual_centroids == pytest.approx(centroids[labels])
        assert distances[np.arange(len(labels)), labels] == pytest.approx(
            distances.min(axis=1)
        )
        assert np.all(np.diff(centroids @ [-1, 1, 1]) >= 0)


def test_low_cardinality_scores_get_separate_segments(spark):
    responses = sample_data.responses(
        spark, [{"stress_level": s} for s in ("1", "5", "5", None)]
    )
    result_df = (
        segments.segment_respondents(responses).select("stress", "segment").distinct()
    )
    assert collect_sorted_rows(result_df) == [(1, 3), (3, 2), (5, 1)]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_spelling_groups(counts):
    group_by_spelling = {spelling: {spelling} for spelling in counts}
    for left, right in itertools.combinations(counts, 2):
        a, b = left.strip().lower(), right.strip().lower()
        if a == b or (min(len(a), len(b)) >= 6 and is_one_edit_apart(a, b)):
            merged = group_by_spelling[left] | group_by_spelling[right]
            group_by_spelling.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            spelling,
            counts[spelling],
            min(group, key=lambda s: (-counts[s], s)),
            sum(map(counts.get, group)),
        )
        for spelling, group in group_by_spelling.items()
    )


def test_industry_spelling_groups_match_brute_force(spark, data_dir):
    counts = fetch_sql_rows(
        data_dir,
        "SELECT industry, count(*) FROM remote_survey WHERE industry NOT NULL GROUP BY 1",
    )
    result_df = analytics.industry_spelling_groups(spark, data_dir)
    assert collect_sorted_rows(result_df) == brute_force_spelling_groups(dict(counts))


def test_spelling_groups_handle_dense_graphs_chains_and_long_strings(
    spark, join_strategy
):
    rng = random.Random(0)
    words = ["".join(rng.choices("aA😕b", k=rng.randint(4, 8))) for _ in range(400)]
    words += ["chain" + "n" * suffix_length for suffix_length in range(70)]
    words += ["w" * 2000 + suffix for suffix in ("", "x", "xyz")]
    for length, position in itertools.product(
        (128, 129, 300), (0, 126, 127, 128, 256, 299)
    ):
        for replacement, n_deleted in (("", 1), ("#", 1), ("#", 0), ("##", 1)):
            text = "".join(rng.choices("abcdé", k=length))
            words += [
                text,
                text[:position] + replacement + text[position + n_deleted :],
            ]
    responses = sample_data.responses(spark, [{"industry": word} for word in words])
    result_df = spellings.group_spelling_variants(responses, "industry")
    assert collect_sorted_rows(result_df) == brute_force_spelling_groups(Counter(words))


def test_spelling_groups_detect_typo_in_very_long_string(spark):
    text = "".join(random.Random(0).choices("abcdé ", k=60_000))
    words = [text, text, text[:40_000] + text[40_001:]]
    responses = sample_data.responses(spark, [{"industry": word} for word in words])
    groups = spellings.group_spelling_variants(responses, "industry").collect()
    assert [(row.canonical == text, row.group_n) for row in groups] == [(True, 3)] * 2


def test_stress_risk_matches_maximum_likelihood_fit(spark, data_dir):
    respondents = fetch_sql_rows(
        data_dir,
        f"""SELECT row_idx, stress >= 4, 1, work_mode = 'Remote', work_mode = 'Hybrid',
            c.gender = 'Female', has_support, IF({HOURS_SQL} > 0 AND {HOURS_SQL} <= 80, {HOURS_SQL}, 40),
            IF({AGE_SQL} BETWEEN 18 AND 80, {AGE_SQL}, 40)
        FROM remote_survey JOIN {CONFORMED_REMOTE} c USING (row_idx) ORDER BY 1""",
    )
    values = np.array(
        [respondent[1:] for respondent in respondents], dtype=float
    ).reshape(-1, 8)
    labels, design = values[:, 0], values[:, 1:]
    coefficients = np.zeros(7)
    for _ in range(30):
        risks = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (risks * (1 - risks))[:, None])
        coefficients += np.linalg.pinv(hessian) @ design.T @ (labels - risks)
    assert collect_sorted_rows(analytics.high_stress_risk(spark, data_dir)) == [
        (*respondent[:2], pytest.approx(risk, abs=1e-8))
        for respondent, risk in zip(respondents, risks, strict=True)
    ]


def test_treatment_model_scores_all_respondents(spark, data_dir):
    rows = collect_sorted_rows(analytics.treatment_model(spark, data_dir))
    assert [row[:2] for row in rows] == fetch_sql_rows(
        data_dir,
        """SELECT row_idx, IF(treatment IN ('Yes', 'No'), treatment = 'Yes', NULL)
        FROM tech_survey ORDER BY 1""",
    )
    assert all(0 <= probability <= 1 for *_, probability in rows)


def test_recovers_synthetic_themes_and_their_shares(spark):
    # Each synthetic comment mixes keywords from one topic with topic-neutral filler words.
    topics = {
        "pay": ["salary", "bonus", "raise", "wage", "pension"],
        "home": ["lonely", "kitchen", "commute", "video", "sofa"],
        "boss": ["manager", "feedback", "trust", "meeting", "praise"],
    }
    topic_mixes = {
        "Yes": ["home"] * 3 + ["pay", "boss"],
        "No": ["home"] + ["pay", "boss"] * 2,
    }
    rng = random.Random(0)

    def generate_comment(topic):
        filler = rng.sample(["Honestly", "lately", "really", "somehow"], 2)
        return f"{filler[0]}, the {' and '.join(rng.sample(topics[topic], 3))}\n{filler[1]} 😕"

    rows = [
        {"remote_work": mode, "comments": generate_comment(t)}
        for mode, mix in topic_mixes.items()
        for t in mix * 40
    ]
    responses = sample_data.responses(
        spark, [*rows, {"comments": "?!"}, {}], TECH_SURVEY
    )
    result_df = themes.themes_by_work_mode(responses)
    topic_by_keywords = {frozenset(words): topic for topic, words in topics.items()}
    shares = {
        (topic_by_keywords[frozenset(row.keywords.split(", "))], row.work_mode): (
            row.share_pct,
            row.share_gap,
        )
        for row in result_df.collect()
    }
    assert shares == {
        ("home", "Remote"): (60, 20),
        ("pay", "Remote"): (20, -10),
        ("boss", "Remote"): (20, -10),
        ("home", "In-Person"): (20, -20),
        ("pay", "In-Person"): (40, 10),
        ("boss", "In-Person"): (40, 10),
    }
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        themes.themes_by_work_mode(responses.repartition(3))
    )


@pytest.mark.parametrize(("n_themes", "n_words"), [(15, 8), (8, 100)])
def test_theme_count_and_vocabulary_size_are_not_capped(spark, n_themes, n_words):
    # The comments are synthetic. Each keyword's first letter identifies its theme.
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def generate_comment(letter):
        word_ids = rng.sample(range(n_words), 4)
        words = [f"{letter}q{letters[n // 26]}{letters[n % 26]}" for n in word_ids]
        return " ".join([*words, rng.choice(["honestly", "lately", "really"])])

    rows = [
        {"comments": generate_comment(letter)}
        for letter in letters[:n_themes]
        for _ in range(200)
    ]
    noise_comment = " ".join("".join(rng.choices(letters, k=9)) for _ in range(5000))
    responses = sample_data.responses(
        spark, [*rows, {"comments": noise_comment}], TECH_SURVEY
    )
    theme_rows = themes.themes_by_work_mode(responses).where("theme > 0").collect()
    initials = [
        "".join({word[0] for word in row.keywords.split(", ")}) for row in theme_rows
    ]
    assert sorted(initials) == list(letters[:n_themes])
    assert all(row.comments > 0.98 * 200 for row in theme_rows)


@pytest.mark.parametrize("comments", [[], ["hello"], ["same words everywhere"] * 5])
def test_too_few_comments_produce_no_themes(spark, comments):
    responses = sample_data.responses(
        spark, [{"comments": text} for text in comments], TECH_SURVEY
    )
    result_df = themes.themes_by_work_mode(responses).select("theme", "comments")
    assert collect_sorted_rows(result_df) == ([(0, len(comments))] if comments else [])
