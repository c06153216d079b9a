"""Test URL filtering. All hosts and URLs in this module are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, collect_tuples
from tidegust.llm import url_filters
from tidegust.llm.bloom_cascade import build_cascade
from tidegust.llm.queries import URL_RULES, url_filter_results
from tidegust.llm.url_filters import (
    RULE_FIELDS,
    build_domain_blocklist,
    apply_url_rules,
)
from tidegust.runtime import create_local_dataframe

EDGE_CASE_URLS = [
    None,
    "",
    "a.net/no-scheme",
    "http://",
    "http://a.net",
    "http://a.net?x=/",
    "http://a.net:80/",
    "http://net/",
    "http://.net/",
    "http://internet/",
    "HTTP://WWW.ÉXAMPLE.NET/EN/",
    "http://Example.Net/en/#/de/",
    "http://notexample.net/en/",
    "http://example.net/en",
    "/go?to=http://example.com/de/x://y\n",
    "http://" + "sub." * 50_000 + "org/fr/" + "x" * 200_000,
    "http://spam.example.org:8080/",
    "http://me:ads@spam.example.org./",
    "http://spam.example.org@clean.example/",
    "http://[::1]:80/",
    "http://spam.example.org/fr/",
    "http://www.spam.example.org/de/",
]


def pages_frame(spark, urls):
    rows = [
        (page_id, url, "extra", "extra", "extra") for page_id, url in enumerate(urls)
    ]
    rows += [(None, *rows[-1][1:])] * 2 if rows else []
    schema = "page_id long, url string, host string, keys string, rule string"
    return create_local_dataframe(spark, rows, schema)


def expected_verdicts(pages, rules, domains):
    rows = []
    for page_id, url in collect_tuples(pages, "page_id", "url"):
        address = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = address.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        hostname = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).removesuffix(".")
        matching_domains = [
            domain for domain in domains if f".{hostname}".endswith(f".{domain}")
        ]
        *_, verdict, rule = max(
            matching_rules, default=("block" if matching_domains else "allow", None)
        )
        rows.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict,
                max(matching_domains, key=len, default=None),
            )
        )
    return rows


def test_cascade_is_exact_on_its_universe_with_few_bits_per_key(spark):
    universe = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    cascade = build_cascade(universe.filter(is_member), universe)
    assert (
        universe.filter(cascade.contains(F.array("key"))[0] != is_member).count() == 0
    )
    assert len(cascade.levels) > 3 and cascade.n_bytes * 8 / 10_000 < 16


def test_filters_sample_without_join_or_shuffle(spark, sample, sample_dir):
    domains = [
        domain for (domain,) in collect_tuples(build_domain_blocklist(sample["pages"]))
    ]
    verdicts = url_filter_results(spark, sample_dir)
    expected = expected_verdicts(sample["pages"], URL_RULES, domains)
    assert collect_tuples(verdicts) == expected
    assert {(None, "block"), (None, "allow"), ("net/", "block")} <= {
        row[3:5] for row in expected
    }
    assert not re.search("Join|Exchange", executed_plan(verdicts))


def test_handles_edge_case_urls_rules_and_blocklist_entries(spark):
    tied_rules = [
        ("allow", "a.net", ""),
        ("block", "a.net", ""),
        ("allow", "example.net", "/"),
    ]
    tied_rules += [("block", "net", "/en/ignored")]
    invalid_rules = [
        (None, "org", "/"),
        ("maybe", "org", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    rules = [
        *URL_RULES,
        *tied_rules,
        *tied_rules,
        *invalid_rules,
        ("block", "INTERNET", None),
    ]
    pages = pages_frame(spark, EDGE_CASE_URLS)
    domains = ["spam.example.org", "www.spam.example.org"]
    blocklist = create_local_dataframe(
        spark, [(domain,) for domain in (*domains, None, "")], "domain string"
    )
    verdicts = apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULE_FIELDS), blocklist
    )
    valid_rules = [*URL_RULES, *tied_rules, ("block", "internet", "")]
    assert collect_tuples(verdicts) == expected_verdicts(pages, valid_rules, domains)


def test_userinfo_port_and_trailing_dot_do_not_bypass_blocklist(spark):
    hosts = [
        "bad.test:81",
        "x@y@BAD.test",
        "a.bad.test.",
        "bad.test.:",
        "bad.test@good.test",
    ]
    pages = pages_frame(spark, [f"http://{host}/" for host in hosts]).dropna(
        subset="page_id"
    )
    blocklist = create_local_dataframe(spark, [("Bad.Test.",)], "domain string")
    verdicts = apply_url_rules(
        pages, create_local_dataframe(spark, [], RULE_FIELDS), blocklist
    )
    assert [row[4:] for row in collect_tuples(verdicts)] == [
        *[("block", "bad.test")] * 4,
        ("allow", None),
    ]


def test_large_lists_are_sharded_across_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "KEYS_PER_CASCADE", 400)
    rng = random.Random(4)

    def random_host(n_labels):
        return ".".join(rng.choices("abcdefghij", k=n_labels))

    def random_path(length):
        return "/" + "".join(rng.choices("xy/", k=length))

    rules = [
        (rng.choice(["allow", "block"]), random_host(2 + n % 2), random_path(n % 5))
        for n in range(300)
    ]
    domains = [random_host(3 + n % 2) for n in range(400)]
    urls = [
        f"https://{random_host(rng.randint(1, 5))}{random_path(rng.randrange(7))}"
        for _ in range(2000)
    ]
    pages = pages_frame(spark, urls + urls[:1] * 1000)
    blocklist = create_local_dataframe(
        spark, [(domain,) for domain in domains], "domain string"
    )
    verdicts = apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULE_FIELDS), blocklist
    )
    assert collect_tuples(verdicts) == expected_verdicts(pages, rules, domains)


def test_blocklist_keywords_match_whole_words_only(spark):
    hosts = ["m.ads-4u.example", "roads.example", "x.casino7.co.example", "example.xxx"]
    blocklist = build_domain_blocklist(
        pages_frame(spark, [f"http://{host}/ads" for host in hosts] + EDGE_CASE_URLS)
    )
    assert collect_tuples(blocklist) == [
        ("ads-4u.example",),
        ("casino7.co.example",),
        ("spam.example.org",),
    ]


@pytest.mark.parametrize(("urls", "rules"), [([], URL_RULES), (EDGE_CASE_URLS[:6], [])])
def test_handles_empty_pages_or_rules(spark, urls, rules):
    pages = pages_frame(spark, urls)
    verdicts = apply_url_rules(pages, create_local_dataframe(spark, rules, RULE_FIELDS))
    assert collect_tuples(verdicts) == expected_verdicts(pages, rules, [])
