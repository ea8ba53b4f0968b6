"""Health rules come from settings: only expressions over the measures pass."""

import pytest

from txvigil.functions.rules import SHIPPED_RULE, normalize_rule, rule_problem


@pytest.mark.parametrize("rule", [
    SHIPPED_RULE,
    "resp_p>0.9 AND (succ_p >= .5 or duration_avg < 1e3)",
    "NOT (resp_p IS NULL) AND trans_count_total BETWEEN 1 AND 5000",
    "CASE WHEN trans_count_total < 10 THEN true ELSE coalesce(resp_p, 0) > 0.9 END",
    "round(succ_count_total / greatest(trans_count_total, 1), 2) in (1, 0.99)",
    normalize_rule("resp_p>0.9&&succ_p>0.9||duration_avg<0.2"),
])
def test_rules_over_the_measures_pass(spark, rule):
    assert rule_problem(spark, rule) is None


# Made up: what somebody who may write settings could try.
@pytest.mark.parametrize("rule", [
    "java_method('java.util.UUID','randomUUID') > 'a'",
    "reflect('java.lang.System','getProperty','user.name') = 'root'",
    "hour(current_timestamp) > 8",
    "current_timestamp IS NULL",
    "input_file_name() = ''",
    "resp_p > 0.9 OR `java_method`('a','b') = 'c'",
    "resp_p > 0.9 OR java_method /* */ ('a','b') = 'c'",
    "sum(resp_p) > 1",
    "rand() > 0.5",
    "row_number() over (order by resp_p) > 1",
    "exists (select 1)",
    "resp_p > 0.9; drop table reports",
    "resp_p > 0.9 && succ_p > 0.9",
    "resp_p",
    "resp > 0.9",
    "resp_p >",
    " ",
    None,
])
def test_other_rules_are_refused(spark, rule):
    assert rule_problem(spark, rule)
