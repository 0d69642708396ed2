"""Keywords by index: the same lines as testing them one by one, for any number of them."""

from __future__ import annotations

import random
import re

from helpers import as_dicts
from runaudit.operators import lineage as LG
from runaudit.operators import rules as R
from runaudit.operators import scan as S
from runaudit.operators import session_parts as SP
from runaudit.sources.tables import Tables


def test_index_keeps_the_lines_of_small_rule_sets(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lines, rules = S.flat_lines(t.scan_rules, t.log_files, t.log_lines), R.collect_rules(t.scan_rules)
    for use_regex in (False, True):
        one_by_one, indexed = (R.matching_lines(lines, rules, use_regex, spark, literals) for literals in (10**6, 0))
        key = lambda r: tuple(r[c] for c in R.LINE_KEY)
        assert sorted(map(key, one_by_one.collect())) == sorted(map(key, indexed.collect()))


def test_ten_thousand_keywords(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lines = S.flat_lines(t.scan_rules, t.log_files, t.log_lines)
    texts = [r["line"] for r in lines.select("line").distinct().orderBy("line").collect()]
    rng = random.Random(8)
    words = {w for line in rng.sample(texts, 40) for w in line.split()} | {f"{rng.choice(texts)[:6]}{i}" for i in range(10_000)}
    rules = [R.Rule(r.system_type, r.log_file_path, tuple(sorted(words))) for r in R.collect_rules(t.scan_rules)]
    kept = {r["line"] for r in as_dicts(R.matching_lines(lines, rules, False, spark).select("line"))}
    assert kept == {line for line in texts if any(w in line for w in words)}


def test_mentions_same_as_plain_search(spark, odd_dir):
    results = Tables(spark, odd_dir).scan_results
    own = {(r.data_set, r.logscan_id) for r in LG.own_data_sets(SP.lineage_sets(results)).collect()}
    want = {}
    names = {n: re.compile(rf"(?<!\w){re.escape(n)}(?!\w)") for n, _ in own}
    for r in results.select("logscan_id", "line_number", "matching_line").collect():
        line = (r.matching_line or "").lower()
        for name, pattern in names.items():
            if name in line and pattern.search(line):
                want.setdefault((name, r.logscan_id), set()).add(r.line_number)
    got = LG.dataset_mentions(results, LG.own_data_sets(SP.lineage_sets(results))).collect()
    assert {(r.data_set, r.logscan_id): (r.lines, r.in_lineage) for r in got} == {k: (len(v), k in own) for k, v in want.items()} and got
