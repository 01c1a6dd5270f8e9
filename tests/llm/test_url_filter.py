from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wattloom.llm.queries import URL_RULES
from wattloom.llm.url_filter import ABSENT, DigestArray, index_rules, classify_urls

RULES_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(
    spark, urls: list[str | None], rules: list[tuple], default: str = "allow", **options
) -> Counter:
    pages_df = spark.createDataFrame(
        [(url, "junk", "junk") for url in urls], "url string, host string, rule string"
    )
    result_df = classify_urls(
        pages_df,
        index_rules(spark.createDataFrame(rules, RULES_SCHEMA), **options),
        default,
    )
    return Counter(
        map(tuple, result_df.select("url", "host", "path", "rule", "verdict").collect())
    )


def test_classifies_edge_case_urls_with_default_rules(spark):
    long_host = "a." * 100_000 + "net"
    cases = [
        (
            "https://WWW.Example.com/en/1?x=/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "x\n://É.net/fr/\nhttp://com/",
            "É.net",
            "/fr/\nhttp://com/",
            "net/fr/",
            "block",
        ),
        (f"://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)),
    ]
    assert collect_verdicts(
        spark, [url for url, *_ in cases], list(URL_RULES)
    ) == Counter(cases)


def test_multi_file_rule_index_matches_brute_force(spark, rng):
    def make_host_and_path(min_labels: int) -> tuple[str, str]:
        path = "".join(rng.choices(["/a", "/é", "/", "/ab"], k=rng.randrange(4)))
        return (
            ".".join(
                rng.choices(["a", "b", "cc", "ü"], k=rng.randrange(min_labels, 5))
            ),
            path,
        )

    rules = {make_host_and_path(2): rng.choice(["allow", "block"]) for _ in range(300)}
    expected = []
    for host, path in (make_host_and_path(1) for _ in range(1_000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, "block"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert collect_verdicts(
        spark, [url for url, *_ in expected], rule_rows, "block", entries_per_file=100
    ) == Counter(expected)


def test_digest_collisions_are_resolved_by_string_comparison(tmp_path):
    data = DigestArray.serialize(
        np.array([5, -2, 5, 5]), pa.array(["a", "b", "c", "d"]), np.array([0, 1, 2, 3])
    )
    (path := tmp_path / "digests").write_bytes(data)
    actual = DigestArray(str(path)).find(
        np.array([5, 5, 5, 5, -2, 9]), pa.array(["d", "c", "a", "b", "b", "a"])
    )
    assert actual.tolist() == [3, 2, 0, ABSENT, 1, ABSENT]


def test_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("b.org", "/", None),
    ]
    expected = [
        ("ftp://a.org", "a.org", "", "a.org", "block"),
        ("ftp://b.org/", "b.org", "/", None, "allow"),
    ]
    assert collect_verdicts(spark, [url for url, *_ in expected], rules) == Counter(
        expected
    )
    assert collect_verdicts(spark, ["ftp://b.org/"], []) == Counter(expected[1:])
    assert not collect_verdicts(spark, [], rules)
    with pytest.raises(ValueError, match="max_bytes"):
        collect_verdicts(spark, [], rules, max_bytes=10)
