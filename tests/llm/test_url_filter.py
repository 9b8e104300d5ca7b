import numpy as np
import pyarrow as pa
import pytest

from loopmart.llm.queries import URL_RULES, url_verdicts
from loopmart.llm.url_filter import compute_host_reputation, classify_urls
from tests.llm.corpora import (
    sort_rows,
    check_and_collect_results,
    table,
    with_conflicting_columns,
)


def pages(spark, urls):
    return with_conflicting_columns(table(spark, zip(urls), url=pa.string()))


def make_labelled_pages(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled pages from per-host (bad, good) counts, plus one null label per host."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in counts.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    return table(spark, rows, url=pa.string(), is_bad=pa.bool_())


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "HTTP://M.Example.ORG/es/É?x=/#y",
            "m.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        ("x\n://com/de/\nb://c", "com", "/de/\nb://c", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://Ä\u212aK.net#/", "Ä\u212ak.net", "", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in ("example.com/de/", "", None, None, "x" * 10**5)
        ],
    ]
    classified_df = classify_urls(
        pages(spark, [row[0] for row in expected]),
        make_labelled_pages(spark, {}),
        URL_RULES,
    )
    assert check_and_collect_results(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_small_sample_estimates_shrink_towards_registered_domain(spark):
    counts = {f"h{n}.spam.co.uk": (27 + n % 3, 3 - n % 3) for n in range(8)}
    counts |= {
        f"h{n}.good{d}.co.uk": (1 + n % 3, 29 - n % 3)
        for n in range(8)
        for d in range(6)
    }
    counts |= {"unlucky.good0.co.uk": (2, 0), "lucky.spam.co.uk": (0, 1)}
    expected = {
        "new.spam.co.uk": "block",
        "user@LUCKY.spam.co.uk.:8080": "block",
        "unlucky.good0.co.uk": "allow",
        "new.good1.co.uk": "allow",
        "unheard.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    urls = [f"ftp://{host}" for host in expected]
    classified_df = classify_urls(
        pages(spark, urls), make_labelled_pages(spark, counts)
    )
    assert {
        url[6:]: verdict
        for url, verdict in check_and_collect_results(classified_df, "url", "verdict")
    } == expected


def test_high_volume_bad_host_does_not_dominate_domain_prior(spark):
    counts = {f"h{n}.example.com": (2, 28) for n in range(12)} | {
        "big.example.com": (9000, 1000)
    }
    urls = ["http://big.example.com/", "http://new.example.com/"]
    actual = check_and_collect_results(
        classify_urls(pages(spark, urls), make_labelled_pages(spark, counts)),
        "verdict",
        "bad_rate",
    )
    assert [verdict for verdict, _ in actual] == ["allow", "block"]
    assert actual[0][1] < 0.3 and actual[1][1] == pytest.approx(0.9, abs=0.01)


def test_shrinkage_reduces_mse_and_lower_bounds_are_calibrated(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(3, 6, size=60)):
        rates = rng.beta(25 * mean, 25 * (1 - mean), size=15)
        true_rates |= {
            f"h{n}.d{domain}.s{domain % 4}": rate for n, rate in enumerate(rates)
        }
    counts = {
        host: (n_bad := rng.binomial(8, rate), 8 - n_bad)
        for host, rate in true_rates.items()
    }
    reputation_pdf = compute_host_reputation(
        pages(spark, []), make_labelled_pages(spark, counts)
    ).toPandas()
    rates = reputation_pdf["site"].map(true_rates)
    raw_mse = (
        (reputation_pdf["n_bad"] / reputation_pdf["n_labelled"] - rates) ** 2
    ).mean()
    assert ((reputation_pdf["bad_rate"] - rates) ** 2).mean() < 0.4 * raw_mse
    assert 0.92 < (reputation_pdf["bad_rate_bound"] <= rates).mean() < 0.98


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert (
        classify_urls(pages(spark, []), make_labelled_pages(spark, {})).collect() == []
    )
    with pytest.raises(ValueError):
        classify_urls(
            pages(spark, []), make_labelled_pages(spark, {}), {"org/": "perhaps"}
        )


def test_job_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_tables, capsys):
    url_verdicts(spark, sample_tables).explain()
    plan = capsys.readouterr().out
    for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian"):
        assert operator not in plan
