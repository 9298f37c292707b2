"""Tests for held-out model quality on the sample tables and behaviour on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit

from tests.support import (
    time_after_noon,
    data_dir,
    line,
    create_log_df,
    create_requests_df,
    rows,
    table,
)
from trafficlens.models.anomalies import rank_anomalies
from trafficlens.models.classifier import classify_clients, score_clients
from trafficlens.models.clusters import cluster_clients
from trafficlens.models.features import PROFILE_COLUMNS, build_client_profiles
from trafficlens.models.forecast import backtest_last_week, forecast_hours
from trafficlens.models.templates import learn_line_formats, learn_url_templates
from trafficlens.operators.reputation import list_entries
from trafficlens.queries import inputs, learning, logs

DAY = 86400


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def brute_force_roc_auc(scores, is_positive):
    """Compute ROC AUC by comparing every positive score with every negative score."""
    differences = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def listing(spark, addresses):
    scores = [(address, "90") for address in addresses]
    return list_entries(
        table(spark, "ip_address string, abuse_confidence_score string", scores)
    )


def test_builds_client_profile_features(spark):
    log_lines = [
        line(url="/a?x"),
        line(url="/a", status=404),
        line(second=60, url="?", status=500),
    ]
    profiles = build_client_profiles(create_requests_df(spark, log_lines))
    assert rows(profiles, *PROFILE_COLUMNS) == [(3, 33.33, 33.33, 2, 2)]


def test_classifier_beats_base_rate_on_held_out_clients(spark, folder):
    clients = learning.abuse_classifier(spark, folder).toPandas()
    held_out = clients[clients.held_out]
    base_rate = clients[~clients.held_out].label.mean()
    assert clients.ip.is_unique and clients.probability.between(0, 1).all()
    assert brute_force_roc_auc(held_out.probability, held_out.label == 1) >= 0.8
    assert ((held_out.probability - held_out.label) ** 2).mean() < (
        (base_rate - held_out.label) ** 2
    ).mean()


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    requests = create_requests_df(
        spark, (line(f"c{n}", status=404 if n < 10 else 200) for n in range(40))
    )
    scanners = [f"c{n}" for n in range(10) if n % 5]

    def train_and_score(listed_ips):
        scored = classify_clients(requests, listing(spark, listed_ips), str(tmp_path))
        return dict(rows(scored, "ip", "probability"))

    scores = train_and_score(scanners)
    assert scores["c5"] > 0.9 > 0.1 > scores["c15"]
    assert train_and_score([*scanners, "c15", "c20"]) == pytest.approx(scores)
    new_profiles = build_client_profiles(
        create_requests_df(spark, [line("new", status=404)])
    )
    assert score_clients(
        new_profiles, f"{tmp_path}/model"
    ).first().probability == pytest.approx(scores["c5"])
    assert rows(spark.read.parquet(f"{tmp_path}/quality"), "clients", "abusive") == [
        (8, 2)
    ]


@pytest.mark.parametrize(("listed", "probability"), [(["c5"], 0.0), (["c1"], 1.0)])
def test_single_class_training_set_yields_constant_probability(
    spark, tmp_path, listed, probability
):
    requests = create_requests_df(spark, [line("c1"), line("c5")])
    scored = classify_clients(requests, listing(spark, listed), str(tmp_path))
    assert rows(scored, "probability") == [(probability,)] * 2


def test_clusters_explain_most_of_the_variance(spark, folder):
    clients = learning.client_clusters(spark, folder).toPandas()
    features = clients[["pct_4xx", "pct_5xx"]].join(
        np.log(clients[["hits", "peak_per_min", "paths"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clients.cluster).transform("mean")
    assert set(clients.cluster) <= set(range(6))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("statuses", "sizes"), [([200] * 3, [3]), ([200, 200, 404], [1, 2])]
)
def test_identical_profiles_share_a_cluster(spark, tmp_path, statuses, sizes):
    requests = create_requests_df(
        spark, (line(f"c{n}", status=code) for n, code in enumerate(statuses))
    )
    cluster_clients(requests, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/clusters"), "clients") == [
        (n,) for n in sizes
    ]


def test_outlier_clients_rank_as_anomalies(spark, folder):
    clients = learning.client_anomaly_scores(spark, folder).toPandas()
    is_outlier = (clients.pct_4xx >= 70) | (clients.peak_per_min >= 60)
    assert brute_force_roc_auc(clients.anomaly_score, is_outlier) >= 0.8
    ranked = clients.sort_values(["anomaly_score", "ip"], ascending=[False, True])
    assert list(ranked.position) == list(range(1, len(clients) + 1))


def test_anomaly_ranking_breaks_ties_by_ip(spark):
    ranked = rank_anomalies(create_requests_df(spark, map(line, "ba")))
    assert rows(ranked, "ip", "anomaly_score", "position") == [
        ("a", 0.0, 1),
        ("b", 0.0, 2),
    ]


def test_forecast_beats_constant_baseline(spark, folder):
    forecast = learning.hourly_traffic_forecast(spark, folder).toPandas()
    age_days = date_diff(lit(forecast.hour.min().date()), col("datetime").cast("date"))
    baseline = (
        inputs.load_requests(spark, folder).where(age_days.between(1, 7)).count() / 168
    )
    assert (
        forecast.hour.nunique() == len(forecast) == 168
        and (forecast.predicted_hits >= 0).all()
    )
    mae = (forecast.actual_hits - forecast.predicted_hits).abs().mean()
    assert mae <= 0.95 * (forecast.actual_hits - baseline).abs().mean()


def test_forecast_ignores_traffic_spikes_clock_resets_and_test_week(spark, tmp_path):
    days = [*range(15), *range(15), *[3] * 100, *[20] * 50, -9000]
    requests = create_requests_df(spark, (line(second=day * DAY) for day in days))
    forecast = backtest_last_week(requests, str(tmp_path))
    expected = [
        (time_after_noon(day * DAY), days.count(day), 2.0) for day in range(14, 21)
    ]
    assert rows(forecast.where("actual_hits + predicted_hits > 0")) == expected
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.mean_absolute_error == pytest.approx(58 / 168)


def test_forecast_downweights_old_history_without_dropping_it(spark):
    hourly_hits = table(
        spark,
        "hour timestamp_ntz, hits long",
        [(time_after_noon(-day * DAY), 1 if day < 60 else 9) for day in range(300)],
    )
    for half_life, expected in ((4, 1.0), (1000, 9.0)):
        forecast = forecast_hours(
            hourly_hits, time_after_noon(DAY).date(), days=1, half_life_weeks=half_life
        )
        assert rows(forecast.where("predicted_hits > 0")) == [
            (time_after_noon(DAY), expected)
        ]


def test_forecast_is_zero_without_history(spark, tmp_path):
    forecast = backtest_last_week(create_requests_df(spark, [line()]), str(tmp_path))
    assert rows(forecast, "predicted_hits") == [(0.0,)] * 168


def test_url_templates_replace_variable_segments_and_keep_frequent_literals(spark):
    names = [first + second for first in "ghijkl" for second in "mnopq"]
    urls = [f"/users/{name}/posts/{n}?page=2" for n, name in enumerate(names)]
    urls += [f"/static/{name}.css" for name in names] + ["/static/main.css"] * 40
    urls += [
        "/t/123e4567-e89b-12d3-a456-426614174000/2025-10-04/9f86d081.png",
        "/v2/login",
        "/",
    ]
    templates = learn_url_templates(
        create_requests_df(spark, (line(url=url) for url in urls))
    )
    assert rows(templates, "template", "paths", "hits") == [
        ("/", 1, 1),
        ("/static/main.css", 1, 40),
        ("/static/{*}.css", 30, 30),
        ("/t/{uuid}/{date}/{hex}.png", 1, 1),
        ("/users/{*}/posts/{id}", 30, 30),
        ("/v2/login", 1, 1),
    ]


def test_unparsed_lines_are_grouped_by_format(spark):
    log_lines = [
        f"worker {n} lost user {name}"
        for n, name in enumerate(["ann", "bo", "cy", "di", "ed"])
    ]
    log_lines += [
        line(f"10.0.0.{n}", n, f"/{n}").replace("GET", "get") for n in range(3)
    ]
    formats = learn_line_formats(
        create_log_df(spark, [*log_lines, "", " ", "10.0.", line()])
    )
    assert rows(formats, "format", "lines", "first_line_id") == [
        ("<blank>", 2, 9),
        ("<ip>", 1, 11),
        ('<ip> [<time>] "<method> <url> <protocol>" <n> <n> <n>', 3, 6),
        ("worker <n> lost user <*>", 5, 1),
    ]


def test_template_and_format_counts_match_parse_stats(spark, folder):
    stats = (
        logs.parse_stats(spark, folder).agg(F.sum("requests"), F.sum("skipped")).first()
    )
    assert (
        learning.url_templates(spark, folder).agg(F.sum("hits")).first()[0] == stats[0]
    )
    assert (
        logs.unparsed_line_formats(spark, folder).agg(F.sum("lines")).first()[0]
        == stats[1]
    )
