"""Classify captures against blocklists and allowlists as of fetch time, using only built-in expressions.

Dated entries are converted to validity intervals. The as-of join is an equi-join on a time grid. Cell
widths grow by a factor of 64 from one grid to the next, and each interval is assigned to the finest
grid in which it spans at most two cells. A rule's intervals do not overlap, so a cell holds at most
about 65 of them per list, however long the rule's history. A capture is joined to one cell of each
grid that its rules use.

Timestamps have no time zone, as everywhere in this library.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm import urls
from cohortline.llm.frames import left_join_overwrite, let, checkpoint_and_cleanup

# In ascending precedence, for breaking ties between entries with the same list, rule and timestamp.
ACTIONS = ("remove", "allow", "block")

_GRID_BITS = 6
_MAX_TIME_MICROS = 1 << 60


def _epoch_micros(timestamp_col: str) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(timestamp_col)
    )


def _grid_cell(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("grid"))


def _url_to_rule(url: Column) -> Column:
    return F.concat_ws("/", urls.host(url), F.nullif(urls.path(url), F.lit("")))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to validity intervals.

    Returns ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if open-ended).

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and optionally ``expires_at``.
    A pattern is a domain with all its subdomains, a host with a path prefix of whole segments, or a single
    page with its query. An entry is valid until it expires or is superseded by a later entry for the
    same list and rule.

    Timestamp ties are broken by ``ACTIONS`` precedence, then by latest expiry; duplicates count once.
    Entries without a date, a host or a known action are ignored. A null ``list_name`` is treated as its own list.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    parsed_entries = entries.filter(urls.host(F.col("pattern")) != "").select(
        F.struct("list_name", _url_to_rule(F.col("pattern")).alias("rule")).alias(
            "subject"
        ),
        "action",
        F.col("listed_at").try_cast("timestamp_ntz").alias("valid_from"),
        expiry.try_cast("timestamp_ntz").alias("expiry"),
    )
    valid_entries = parsed_entries.filter(
        F.col("action").isin(*ACTIONS) & F.col("valid_from").isNotNull()
    )
    precedence = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expiry"),
        "expiry",
    )
    top_entry = F.max_by(F.struct("action", "expiry"), precedence).alias("entry")
    changes = checkpoint_and_cleanup(
        valid_entries.groupBy("subject", "valid_from")
        .agg(top_entry)
        .withColumn("day", F.to_date("valid_from"))
    )

    # Find the next change within the day, then across days, so that no task sorts a rule's full history.
    days = changes.groupBy("subject", "day").agg(F.min("valid_from").alias("first"))
    next_day_change = F.lead("first").over(Window.partitionBy("subject").orderBy("day"))
    same_day_change = F.lead("valid_from").over(
        Window.partitionBy("subject", "day").orderBy("valid_from")
    )
    joined = changes.join(
        days.select("subject", "day", next_day_change.alias("next_day")),
        ["subject", "day"],
    )
    valid_to = F.least(same_day_change, "next_day", "entry.expiry").alias("valid_to")
    intervals = joined.select("subject.*", "entry.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _candidate_rules(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all rules that could match a URL, most specific last. No listed rule exceeds the given limits."""

    def array_prefixes(parts: Column, max_length: int) -> Column:
        return let(
            F.slice(parts, 1, max_length),
            lambda head: F.transform(head, lambda _, i: F.slice(head, 1, i + 1)),
        )

    def build_rules(host: Column) -> Column:
        label_prefixes = array_prefixes(F.reverse(F.split(host, r"\.")), max_labels)
        domains = F.transform(
            label_prefixes,
            lambda reversed_labels: F.array_join(F.reverse(reversed_labels), "."),
        )
        path_prefixes = F.transform(
            array_prefixes(urls.path_segments(url), max_segments),
            lambda prefix: F.concat_ws("/", host, prefix),
        )
        return F.array_distinct(
            F.concat(domains, path_prefixes, F.array(_url_to_rule(url)))
        )

    return let(urls.host(url), build_rules)


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the block status as of fetch time to ``captures`` (``url``, ``fetched_at``), keeping all rows and columns.

    Among the intervals valid at fetch time, the most specific rule wins; ties go to a block, then to the
    first list by name. Adds the winning interval's columns (null if there is no match) and ``blocked``,
    overwriting existing columns of the same names.

    A capture with a null, empty or unparseable URL or timestamp is not blocked, and empty lists block
    nothing. URLs may be of any length. Duplicate rows get the same result, and empty input gives empty output.
    """
    start = _epoch_micros("valid_from")
    end = F.coalesce(_epoch_micros("valid_to"), F.lit(_MAX_TIME_MICROS))
    grid = (F.ceil(F.log2(end - start) / _GRID_BITS) * _GRID_BITS).cast("int")
    intervals = checkpoint_and_cleanup(
        build_validity_intervals(entries).withColumns(
            {"start": start, "end": end, "grid": grid}
        )
    )
    interval_cells = intervals.withColumn(
        "cell",
        F.explode(F.sequence(_grid_cell(F.col("start")), _grid_cell(F.col("end") - 1))),
    )
    rule_grids = checkpoint_and_cleanup(intervals.select("rule", "grid").distinct())
    rule_parts = (
        F.split(urls.host(F.col("rule")), r"\."),
        urls.path_segments(F.col("rule")),
    )
    max_depths = rule_grids.agg(
        *[F.coalesce(F.max(F.size(parts)), F.lit(0)) for parts in rule_parts]
    ).first()

    join_key = F.struct(
        "url", F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at")
    )
    rules = F.posexplode(_candidate_rules(F.col("key.url"), *max_depths)).alias(
        "specificity", "rule"
    )
    candidates = (
        captures.select(join_key.alias("key"))
        .select("key", rules)
        .join(rule_grids, "rule")
    )
    fetched_micros = _epoch_micros("key.fetched_at")
    matches = candidates.withColumn("cell", _grid_cell(fetched_micros)).join(
        interval_cells, ["rule", "grid", "cell"]
    )
    matches = matches.filter(
        (F.col("start") <= fetched_micros) & (fetched_micros < F.col("end"))
    )

    precedence = F.struct(
        -F.col("specificity"), F.col("action") != "block", "list_name"
    )
    best_match = F.min_by(
        F.struct("list_name", "rule", "action", "valid_from", "valid_to"), precedence
    )
    decisions = checkpoint_and_cleanup(
        matches.groupBy("key")
        .agg(best_match.alias("deciding"))
        .select("key", "deciding.*")
    )
    return left_join_overwrite(captures, join_key, decisions).withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )
