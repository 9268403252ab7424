"""Reports gather the analyses' panels; each section equals the analysis it comes from."""

from monthwise.plans import analysis, reports


def _section(df, name):
    return [r for r in df.collect() if r["section"] == name]


def test_trend_report_sections(spark, sf001):
    report = reports.trend_report(spark, sf001)
    assert {r["section"] for r in report.collect()} == {
        "headline_trend", "monthly_panel", "annual_panel", "growth_ranking"
    }
    trend = {r["sales_date"]: r["rolling_12"] for r in analysis.rolling_trend(spark, sf001).collect()}
    got = {r["sales_date"]: r["value"] for r in _section(report, "headline_trend") if r["measure"] == "rolling_12"}
    assert got == trend
    ranks = {r["kind_of_business"]: r["rank_no"] for r in analysis.growth_ranking(spark, sf001).collect()}
    got = {r["kind_of_business"]: r["value"] for r in _section(report, "growth_ranking") if r["measure"] == "rank_no"}
    assert got == {k: float(v) for k, v in ranks.items()}


def test_change_report_sections(spark, sf001):
    report = reports.change_report(spark, sf001)
    corr = analysis.series_correlation(spark, sf001).first()["correlation"]
    assert [r["value"] for r in _section(report, "correlation")] == [corr]
    shares = analysis.average_contribution(spark, sf001).collect()
    got = {r["kind_of_business"]: r["value"] for r in _section(report, "average_contribution")}
    assert got == {r["kind_of_business"]: r["avg_share_pct"] for r in shares}


def test_rolling_report_sections(spark, sf001):
    report = reports.rolling_report(spark, sf001)
    rolling = analysis.rolling_multi_window(spark, sf001).collect()
    got = {(r["kind_of_business"], r["sales_date"], r["measure"]): r["value"] for r in _section(report, "rolling_means")}
    for r in rolling:
        for n in (3, 6, 12):
            assert got[(r["kind_of_business"], r["sales_date"], f"rolling_{n}")] == r[f"rolling_{n}"]


def test_duplicate_dates_fail_the_calling_job(spark, sf001):
    from monthwise.operators.checks import CheckFailed

    repeated = analysis.duplicate_key_check(spark, sf001)
    assert repeated.count() > 0
    try:
        analysis.require_unique_series_dates(spark, sf001)
    except CheckFailed as exc:
        assert "surplus rows" in str(exc)
    else:
        raise AssertionError("repeated (date, label) keys did not fail")
