import re
from hashlib import sha256
from itertools import count

from emberwatch.llm.queries import URL_RULES, url_verdicts
from emberwatch.llm.tables import read_corpus
from emberwatch.llm.urls import judge_urls
from tests.llm.corpus import create_df, lower, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def brute_force_url_verdict(page_id, url, rules, default_verdict="allow"):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    valid_rules = [
        (lower(suffix), prefix or "", verdict)
        for suffix, prefix, verdict in rules
        if suffix and verdict
    ]
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in valid_rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return page_id, host, path, rule, verdict, url


def test_matches_brute_force_on_sample_pages(spark, sample_dir):
    rules = spark.sql(URL_RULES).collect()
    pages = read_corpus(spark, sample_dir, "pages").select("page_id", "url").collect()
    assert sorted(url_verdicts(spark, sample_dir).collect()) == sorted(
        brute_force_url_verdict(*page, rules) for page in pages
    )


def test_handles_edge_case_rows_and_rule_precedence(spark, no_broadcasts):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/en/1", "block"),
        ("example.org", "/en/1", "allow"),
    ]
    rules += [
        ("a.test", "/x", "allow"),
        ("test", "/xyz", "block"),
        *[("é.test", None, "allow")] * 2,
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("net", "/", None),
        ("exampl", "e/", "allow"),
    ]
    urls = [
        None,
        "",
        "example.org/en/1",
        "://",
        "http://example.org",
        "http://example.org?x=/en/1",
        "x://example/",
    ]
    urls += [
        "HTTP://WWW.EXAMPLE.ORG/en/17#x",
        "http://example.org/EN/1",
        "http://badexample.org/en/1",
        "x://a.net/",
    ]
    urls += [
        "x://a.test/xyz",
        "x://b.test/xyz",
        "x://É.test",
        "x://é.test",
        "x://example.org:80/en/1",
    ]
    urls += ["a?b://org/\n", f"x://{'a.' * 5000}example.org/en/1{'0' * 100_000}"]
    pages = [*enumerate(urls), (None, "x://org/"), (7, urls[7])]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "host path rule verdict prefix"
    )
    actual = judge_urls(
        pages_df,
        with_conflicting_columns(create_df(spark, rules, RULES_SCHEMA), "url digest"),
        "block",
    ).collect()
    assert len(actual) == len(pages) - 1
    assert set(actual) == {
        brute_force_url_verdict(*page, rules, "block") for page in pages
    }
    assert {row.page_id: row.verdict for row in actual if row.page_id in (7, 11)} == {
        7: "block",
        11: "allow",
    }


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_hash_prefix = {}
    for host in (f"host{i}.test" for i in count()):
        if (
            colliding_host := host_by_hash_prefix.setdefault(
                sha256(f"{host}#/".encode()).digest()[:4], host
            )
        ) != host:
            break
    pages = create_df(
        spark, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")], PAGES_SCHEMA
    )
    actual = judge_urls(pages, create_df(spark, [(host, "/", "block")], RULES_SCHEMA))
    assert sorted(actual.select("page_id", "verdict").collect()) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_handles_empty_tables(spark):
    assert (
        judge_urls(create_df(spark, [], PAGES_SCHEMA), spark.sql(URL_RULES)).collect()
        == []
    )
    actual = judge_urls(
        create_df(spark, [(1, "x://a/b")], PAGES_SCHEMA),
        create_df(spark, [], RULES_SCHEMA),
    )
    assert actual.collect() == [(1, "a", "/b", None, "allow", "x://a/b")]
