"""Tests for cleaning and joining synthetic abuse lists and tracking score history."""

from datetime import date

from tests.support import collect_tuples, line, create_requests_df, rows, table
from trafficlens.operators import countermeasures, reputation, reputation_review

ABUSE_LIST_SCHEMA = "ipAddress string, abuseConfidenceScore string"
DAY = 86400


def october(day):
    return date(2025, 10, day)


def create_scores_df(spark, exports):
    updates = [
        (f"202510{day:02d}_checked.csv", ip, score) for day, ip, score in exports
    ]
    updates += [("latest.csv", "a", "99"), ("20251001_checked.csv", " ", "99")]
    return reputation_review.exported_scores(
        table(spark, "reputation_updates", updates)
    )


def test_cleaning_trims_casts_adds_join_key_and_is_idempotent(spark):
    raw_rows = [
        ("\u3000Ab::1\n", " 9e1", "TRUE", " a  b "),
        (" ", "90%", "no", None),
        (None, "", "0", ""),
    ]
    cleaned_df = reputation.clean_reputation(
        table(spark, f"{ABUSE_LIST_SCHEMA}, isTor string, isp string", raw_rows)
    )
    assert rows(cleaned_df) == [
        (None, None, 0.0, "", None),
        ("", None, None, None, ""),
        ("Ab::1", 90.0, 1.0, "a  b", "ab::1"),
    ]
    assert rows(reputation.clean_reputation(cleaned_df)) == rows(cleaned_df)


def test_duplicate_join_keys_fan_out_and_missing_keys_never_match(spark):
    addresses = [("a",), ("A ",), ("",), (None,)]
    abuse_df = reputation.clean_reputation(
        table(spark, "ipAddress string", [*addresses, ("b",)] * 2)
    )
    observed_df = reputation.clean_ip_table(table(spark, "IP string", addresses))
    assert reputation.matched_rows(abuse_df, observed_df).count() == 8
    assert rows(reputation.unmatched_rows(observed_df, abuse_df)) == [
        (None, None),
        ("", ""),
    ]
    assert reputation.unmatched_rows(abuse_df, observed_df).count() == 6


def test_matches_are_sorted_by_available_columns(spark):
    abuse_df = table(spark, "ipAddress string", [("a",), ("b",), ("c",), ("d",)])
    observed_df = table(
        spark,
        "IP string, hits string",
        [("d", "9"), ("a", "x"), ("c", "10"), ("b", "9")],
    )
    cleaned_dfs = reputation.clean_reputation(abuse_df), reputation.clean_ip_table(
        observed_df
    )
    matched_df = reputation.drop_observed_address(reputation.matched_rows(*cleaned_dfs))
    expected = [("c", 10.0), ("b", 9.0), ("d", 9.0), ("a", None)]
    assert collect_tuples(reputation.sort_matched(matched_df)) == expected


def test_as_of_join_uses_latest_export_even_with_null_score(spark):
    scores_df = create_scores_df(
        spark, [(5, "a", "9"), (5, " A", "10"), (7, "a", "junk"), (30, "a", "80")]
    )
    requests_df = create_requests_df(
        spark, (line("A", day * DAY) for day in (0, 1, 1, 2, 4))
    )
    assert rows(reputation_review.reputation_as_of(requests_df, scores_df)) == [
        (october(4), "A", 1, None, None, None),
        (october(5), "A", 2, october(5), 10.0, 0),
        (october(6), "A", 1, october(5), 10.0, 1),
        (october(8), "A", 1, october(7), None, 1),
    ]


def test_reverting_to_earlier_score_starts_new_history_period(spark):
    daily_scores = [
        (1, "50"),
        (1, "9"),
        (2, "junk"),
        (9, "50.0"),
        (10, "70"),
        (11, "50"),
    ]
    scores_df = create_scores_df(
        spark, [(day, "a", score) for day, score in daily_scores]
    )
    assert rows(reputation_review.reputation_history(scores_df)) == [
        ("a", october(1), october(10), 50.0, 2),
        ("a", october(10), october(11), 70.0, 1),
        ("a", october(11), None, 50.0, 1),
    ]


def test_equivalent_ip_notations_match_on_canonical_address(spark):
    observed_ips = [
        "192.0.2.1",
        "192.0.2.1 ",
        "2001:DB8::1",
        "fe80::1%eth0",
        "[::2]",
        "junk",
        None,
    ]
    abuse_rows = [
        ("::ffff:c000:201", "5"),
        ("::FFFF:c000:201", "60"),
        ("::192.0.2.1", "1"),
        ("::2", "1"),
    ]
    abuse_rows += [
        ("2001:db8::1", "1"),
        ("2001:0db8:0:0:0:0:0:1", "x"),
        ("fe80::1", "1"),
        ("other", "1"),
    ]
    matched_df = reputation_review.canonical_address_matches(
        table(spark, "ip string", [(ip,) for ip in observed_ips]),
        reputation.list_entries(table(spark, ABUSE_LIST_SCHEMA, abuse_rows)),
    )
    assert rows(matched_df) == [
        ("192.0.2.1", "::ffff:c000:201", "00000000000000000000ffffc0000201", 60.0),
        (
            "2001:db8::1",
            "2001:0db8:0:0:0:0:0:1",
            "20010db8000000000000000000000001",
            None,
        ),
    ]


def test_rate_limit_rejects_excess_requests_per_minute(spark):
    request_args = (
        [("bot", 0)] * 5
        + [("bot", 60)] * 4
        + [("user", 59)] * 3
        + [("user", 60), ("idle", 0)]
    )
    requests_df = create_requests_df(spark, (line(*args) for args in request_args))
    entries_df = reputation.list_entries(
        table(spark, ABUSE_LIST_SCHEMA, [("BOT", "50"), ("user", "49")])
    )
    assert rows(
        countermeasures.simulate_rate_limits(requests_df, entries_df, limits=(2, 3))
    ) == [
        (2, False, 2, 5, 1, 1),
        (2, True, 1, 9, 1, 5),
        (3, False, 2, 5, 0, 0),
        (3, True, 1, 9, 1, 3),
    ]


def test_block_applies_only_to_following_week(spark):
    request_rows = [
        ("bot", 0, 404),
        ("bot", 7, 404),
        ("once", 0, 404),
        ("once", 14, 200),
        ("user", 7, 200),
    ]
    requests_df = create_requests_df(
        spark, (line(ip, day * DAY, status=code) for ip, day, code in request_rows)
    )
    assert rows(countermeasures.backtest_blocking(requests_df)) == [
        ("2025W40", None, 2, 2, 2, 2, 0),
        ("2025W41", None, 1, 0, 1, 0, 0),
        ("2025W41", "SCANNER_LIKE", 1, 1, 1, 1, 0),
        ("2025W42", None, 1, 0, 1, 0, 0),
    ]


def test_lead_time_spans_first_flag_to_first_abusive_export(spark):
    request_rows = [
        ("A", 0, 200),
        ("A", 1, 404),
        ("A", 3, 500),
        ("b", 2, 404),
        ("unlisted", 0, 404),
    ]
    requests_df = create_requests_df(
        spark, (line(ip, day * DAY, status=code) for ip, day, code in request_rows)
    )
    scores_df = create_scores_df(
        spark, [(6, "a", "49"), (9, "a", "50"), (12, "a", "90"), (2, "b", "70")]
    )
    assert rows(countermeasures.listing_lead_times(requests_df, scores_df)) == [
        ("A", october(5), 2, october(9), 4),
        ("b", october(6), 1, october(2), -4),
    ]
