"""Tests for URL filtering against a pure Python reference implementation. All URLs are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from purlin.llm.url_filter import (
    STANDARD_RULES,
    extract_alias_links,
    apply_url_rules,
    url_verdicts,
)
from tests.llm.samples import create_corpus_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

RULE_COLUMNS = "verdict string, host string, path string"
LINK_COLUMNS = "source string, target string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?a=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x#y",
        "http://É.example.com/EN/",
        "http://notexample.com/en/",
    ),
    *(
        "http://a.www.example.com/en/",
        "http://example.com:80/en/",
        "x?u=http://a.net/es/\n1",
    ),
    *("http://net/fr/", "http://net/fr/", "http://" + "a." * 100_000 + "net/es/"),
]


def brute_force(urls, rules, links):
    def parse_url(url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        return re.sub("[A-Z]", lambda match: match[0].lower(), host), path

    def match_rule(url):
        host, path = parse_url(url)
        matching_rules = [
            (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, 0, None, None))[2:]

    aliases = {}
    for link in links:
        for url in (
            component := set().union(
                *(aliases.get(endpoint, {endpoint}) for endpoint in link)
            )
        ):
            aliases[url] = component
    for url in urls:
        rule, verdict = match_rule(url)
        alias_verdicts = {alias: match_rule(alias)[1] for alias in aliases.get(url, ())}
        blocked_aliases = [
            alias for alias in alias_verdicts if alias_verdicts[alias] == "block"
        ]
        alias = (
            min(blocked_aliases)
            if blocked_aliases and not rule and "allow" not in alias_verdicts.values()
            else None
        )
        yield url, *parse_url(url), rule, verdict or (
            "block" if alias else "allow"
        ), alias


def run_url_filter(spark, urls, rules, links):
    rule_and_link_dfs = create_corpus_df(spark, rules, RULE_COLUMNS), create_corpus_df(
        spark, links, LINK_COLUMNS
    )
    return apply_url_rules(
        create_corpus_df(spark, zip(urls), "url string"), *rule_and_link_dfs
    )


def test_rules_handle_edge_case_urls(spark):
    rules = [*STANDARD_RULES, ("allow", "net", "/fr/"), *STANDARD_RULES]
    verdicts_df = run_url_filter(
        spark,
        EDGE_CASE_URLS,
        [*rules, ("block", None, "/")],
        [(None, "http://net/es/")],
    )
    assert_same_rows(verdicts_df, brute_force(EDGE_CASE_URLS, rules, []))


def test_skewed_host_avoids_cross_join_of_rules_and_pages(spark):
    ids_df = spark.range(200_000)
    paths_df = ids_df.selectExpr("'/' || 2 * id || '/' AS path")
    rules_df = paths_df.selectExpr("'block' AS verdict", "'a.org' AS host", "path")
    pages_df = ids_df.selectExpr("'http://a.org/' || id || '/page' AS url")
    verdicts_df = apply_url_rules(
        pages_df, rules_df, create_corpus_df(spark, [], LINK_COLUMNS)
    )
    assert_same_rows(
        verdicts_df.groupBy("verdict").count(), [("allow", 100_000), ("block", 100_000)]
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rng = random.Random(0)
    tlds = ["org"] * 20 + ["net", "net", "com"]
    urls = [f"http://site.{rng.choice(tlds)}/es/{n}" for n in range(400)]
    links = [tuple(rng.choices(urls, k=2)) for _ in range(170)]
    chain_urls = [f"http://hop.org/{n}" for n in range(60)] + [
        "http://unfetched.net/fr/"
    ]
    hub_links = [(f"http://mirror{n}.org/", "http://hub.net/es/") for n in range(100)]
    links += [
        *zip(chain_urls, chain_urls[1:]),
        (chain_urls[9], chain_urls[0]),
        *hub_links,
    ]
    urls += chain_urls[:-1] + [mirror for mirror, _ in hub_links]

    expected = list(brute_force(urls, STANDARD_RULES, links))
    assert 160 < sum(row[-1] is not None for row in expected) < 300
    assert_same_rows(run_url_filter(spark, urls, STANDARD_RULES, links), expected)


def test_extracts_alias_links_from_tags_and_tracking_parameters(spark):
    base_url = "https://a.org/dir/page?id=1"
    targets_by_html = {
        '<LINK href="https://b.org/x?a=1&amp;b=2#top" rel="canonical">': "https://b.org/x?a=1&b=2",
        "<link rel=stylesheet href=s.css><link rel='canonical' href='/y'>": "https://a.org/y",
        '<meta http-equiv="Refresh" content="0; URL=//c.org/">': "https://c.org/",
        "<link rel=canonical href=other>": "https://a.org/dir/other",
        '<link rel="canonical" href="?id=2">': "https://a.org/dir/page?id=2",
    }
    tracking_url = "https://a.org/dir/page?utm_source=x&id=1&gclid=2#top"
    pages = [
        *((base_url, html) for html in targets_by_html),
        (base_url, "<p>"),
        (tracking_url, None),
        (None, ""),
    ]
    links_df = extract_alias_links(
        create_corpus_df(spark, pages, "url string, html string")
    )
    assert_same_rows(
        links_df,
        [
            *((base_url, target) for target in targets_by_html.values()),
            (tracking_url, base_url),
        ],
    )


def test_preserves_other_columns_and_overwrites_stale_verdicts(spark):
    pages_df = with_conflicting_columns(
        create_corpus_df(spark, [("http://a.net/es/",)], "url string")
    )
    rules_df = create_corpus_df(spark, STANDARD_RULES, RULE_COLUMNS)
    links_df = create_corpus_df(spark, [], LINK_COLUMNS)
    verdicts_df = apply_url_rules(
        pages_df.withColumn("verdict", F.lit(1)), rules_df, links_df
    )
    assert verdicts_df.first() == (
        *pages_df.first(),
        "a.net",
        "/es/",
        "net/es/",
        "block",
        None,
    )
    assert apply_url_rules(pages_df.limit(0), rules_df.limit(0), links_df).isEmpty()


def test_computes_verdicts_for_given_pages_without_python_udfs(
    spark, given_dir, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    verdicts_df = url_verdicts(spark, given_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

    assert verdicts_df.drop("blocked_alias").schema.simpleString() == (
        "struct<page_id:bigint,host:string,path:string,rule:string,verdict:string>"
    )
    pages = pq.read_table(f"{given_dir}/pages.parquet").to_pydict()
    expected = zip(pages["page_id"], brute_force(pages["url"], STANDARD_RULES, []))
    assert_same_rows(verdicts_df, [(page_id, *row[1:]) for page_id, row in expected])
