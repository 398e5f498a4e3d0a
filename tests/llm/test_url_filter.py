"""Test URL rules on synthetic URLs, and host reputation estimates against the true rates behind the outcomes."""

import pytest
from pyspark.sql import functions as F

from blotterlake.llm.host_reputation import compute_host_posteriors
from blotterlake.llm.jobs import URL_RULES, url_verdicts
from blotterlake.llm.url_filter import RULE_SCHEMA, label_page_content, classify_urls
from blotterlake.llm.urls import parse_registered_domain
from blotterlake.operators.frames import create_local_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, generate_text


def run_url_filter(
    spark, pages: list[tuple], outcomes: list[tuple] = (), rules: list[tuple] = ()
):
    inputs = zip(
        (pages, outcomes, rules),
        ("page_id bigint, url string", "url string, is_bad boolean", RULE_SCHEMA),
    )
    return classify_urls(*(documents(spark, rows, schema) for rows, schema in inputs))


def test_longest_matching_rule_takes_precedence(spark, either_method):
    long_host = "a." * 20_000 + "net"
    expected = {
        "http://Shop.EXAMPLE.net/en/x?a=/b#c": (
            "shop.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.org/fr/://example.com/de/\n#": (
            "É.org",
            "/fr/://example.com/de/\n",
            "org/fr/",
            "allow",
        ),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://tie.io/": ("tie.io", "/", "tie.io/", "block"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(expected), (None, "http://planet/"), (None, "http://planet/")]
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("allow", "tie.io", "/"),
        ("block", "tie.io", "/"),
        (None, "planet", "/"),
    ]
    actual = collect_sorted_tuples(
        run_url_filter(spark, pages, rules=rules),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sort_rows((page_id, *expected[url]) for page_id, url in pages)


def test_registered_domain_uses_longest_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@www.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
        "": ("", ""),
    }
    hosts_df = create_local_df(spark, zip(expected), "host string")
    assert (
        dict(hosts_df.select("host", parse_registered_domain(F.col("host"))).collect())
        == expected
    )


def test_domain_prior_dominates_until_host_has_enough_observations(spark):
    counts = {f"{n}.spam.com": (18, 2) for n in range(12)} | {
        "honest.spam.com": (0, 60),
        "hacked.a.com": (900, 10),
    }
    counts |= {f"{n}.{name}.com": (1, 19) for n in range(12) for name in "abcd"} | {
        "unlucky.a.com": (1, 0)
    }
    outcomes = [
        (f"http://{host}/", n < bad)
        for host, (bad, good) in counts.items()
        for n in range(bad + good)
    ]
    outcomes += [
        (None, True),
        ("http://new.a.com/", None),
        *[("http://young.spam.com/", True)] * 4,
    ]
    blocked = ["0.spam.com", "hacked.a.com", "young.spam.com"]
    allowed = ["honest.spam.com", "unlucky.a.com", "new.a.com", "unknown.org"]
    pages = [
        *enumerate(f"http://{host}/" for host in [*blocked, *allowed, "new.spam.com"]),
        (9, "x://1.spam.com/ok"),
    ]

    by_host = {
        row["host"]: row
        for row in collect_dicts(
            run_url_filter(spark, pages, outcomes, [("allow", "spam.com", "/ok")])
        )
    }
    assert [by_host[host]["verdict"] for host in [*blocked, *allowed]] == [
        "block"
    ] * 3 + ["allow"] * 4
    assert (
        by_host["new.spam.com"]["bad_rate"] > 0.7
        and by_host["new.a.com"]["bad_rate"] < 0.2
    )
    assert (
        by_host["1.spam.com"]["lower_bound"] > 0.5
        and by_host["1.spam.com"]["verdict"] == "allow"
    )


def test_shrinkage_reduces_error_and_posterior_variance_is_calibrated(spark, random):
    true_rates, host_counts = {}, []
    for domain in range(60):
        mean = random.betavariate(2, 4)
        for host in (
            f"h{n}.d{domain}.{'com' if domain % 2 else 'org'}" for n in range(20)
        ):
            true_rates[host] = random.betavariate(20 * mean, 20 * (1 - mean))
            bad_count = sum(random.random() < true_rates[host] for _ in range(8))
            host_counts.append((host, bad_count, 8 - bad_count))

    empirical_error = posterior_error = posterior_variance = 0
    for row in compute_host_posteriors(
        create_local_df(spark, host_counts, "host string, bad bigint, good bigint")
    ).collect():
        mean = row.alpha / (row.alpha + row.beta)
        empirical_error += (row.bad / 8 - true_rates[row.host]) ** 2
        posterior_error += (mean - true_rates[row.host]) ** 2
        posterior_variance += mean * (1 - mean) / (row.alpha + row.beta + 1)
    assert posterior_error < empirical_error / 2 and posterior_error == pytest.approx(
        posterior_variance, rel=0.3
    )


def test_pages_are_labelled_by_their_visible_text(spark, random):
    text = generate_text(random, 60)
    expected = {
        f"<script>casino('</p>')</script><!-- poker --><p class='xxx'>{text} &amp; &#38;</p>": False,
        f"<style>{text}</style><p>Too thin.</p>": True,
        f"<p>{text.replace(' ', ' | ')}</p>": True,
        f"<p>{generate_text(random, 100_000)} Casino</p>": True,
        "<" * 100_000: True,
        None: None,
    }
    labelled_df = label_page_content(
        create_local_df(spark, zip("abcdef", expected), "url string, html string")
    )
    assert collect_sorted_tuples(labelled_df) == list(zip("abcdef", expected.values()))


def test_job_blocks_only_spam_hosts_by_reputation(spark, large_dir):
    verdicts = collect_dicts(url_verdicts(spark, large_dir))
    blocked = {
        row["host"].split(".")[-3]
        for row in verdicts
        if row["rule"] is None and row["verdict"] == "block"
    }
    assert len(verdicts) == 2500 and blocked == {
        "casino-win",
        "cheap-pills",
        "free-bets",
    }
