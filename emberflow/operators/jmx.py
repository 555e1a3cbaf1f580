"""Relabelling raw broker JMX attributes into metric samples.

An exporter turns each bean attribute ``domain<key=value, ...><>attribute`` into a
named sample. Only allow-listed domains are considered; the first rule whose pattern
matches the whole bean names the sample and fills its labels; beans no rule matches
are dropped. Names are lower-cased and reduced to the characters metric names allow.
Patterns use Java regular expressions, as the exporter does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bean domains the exporter reads.
ALLOWED_DOMAINS = ("kafka.server", "kafka.controller", "kafka.network", "kafka.log", "java.lang", "java.nio")


@dataclass(frozen=True)
class RelabelRule:
    """A pattern over the whole bean and the name / labels it produces.

    ``name``, ``label_type`` and ``label_name`` are templates in which ``$1``..``$9``
    refer to the pattern's groups.
    """

    pattern: str
    name: str
    label_type: str | None = None
    label_name: str | None = None


# The exporter's rules, in order.
BROKER_RULES = (
    RelabelRule(r"kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)", "kafka_$1_$4", "$2", "$3"),
    RelabelRule(r"kafka.(\w+)<type=(.+)><>([a-z-]+)", "kafka_$1_$3", "$2"),
    RelabelRule(r"java.lang<type=OperatingSystem><>(\w+)", "java_lang_OperatingSystem_$1"),
    RelabelRule(r"java.lang<type=Runtime><>Uptime", "java_lang_Runtime_Uptime"),
)


def _fill(template: str | None, bean: Column, pattern: str) -> Column:
    if template is None:
        return F.lit(None).cast("string")
    parts: list[Column] = []
    i = 0
    while i < len(template):
        if template[i] == "$" and i + 1 < len(template) and template[i + 1].isdigit():
            parts.append(F.regexp_extract(bean, pattern, int(template[i + 1])))
            i += 2
        else:
            j = i + 1
            while j < len(template) and not (template[j] == "$" and j + 1 < len(template) and template[j + 1].isdigit()):
                j += 1
            parts.append(F.lit(template[i:j]))
            i = j
    return F.concat(*parts)


def metric_name(raw_name: Column) -> Column:
    """Lower-case and replace characters other than letters, digits, '_' and ':'."""
    return F.regexp_replace(F.lower(raw_name), "[^a-zA-Z0-9_:]", "_")


def relabel_beans(beans: DataFrame, rules: tuple[RelabelRule, ...] = BROKER_RULES,
                  domains: tuple[str, ...] = ALLOWED_DOMAINS) -> DataFrame:
    """One sample per bean row that an allowed domain and a rule accept."""
    bean = F.col("bean")
    allowed = F.substring_index(bean, "<", 1).isin(*domains)
    name = label_type = label_name = None
    for rule in rules:
        anchored = "^(?:" + rule.pattern + ")$"
        hit = bean.rlike(anchored)
        groups = "^" + rule.pattern + "$"
        vals = (_fill(rule.name, bean, groups), _fill(rule.label_type, bean, groups), _fill(rule.label_name, bean, groups))
        if name is None:
            name, label_type, label_name = (F.when(hit, v) for v in vals)
        else:
            name = name.when(hit, vals[0])
            label_type = label_type.when(hit, vals[1])
            label_name = label_name.when(hit, vals[2])
    named = beans.select("scrape_ts", "instance", "bean", "value",
                         F.when(allowed, name).alias("raw_name"),
                         F.when(allowed, label_type).alias("label_type"),
                         F.when(allowed, label_name).alias("label_name"))
    kept = named.filter(F.col("raw_name").isNotNull())
    return kept.select("scrape_ts", "instance", "bean", metric_name(F.col("raw_name")).alias("metric"),
                       "label_type", "label_name", "value")
