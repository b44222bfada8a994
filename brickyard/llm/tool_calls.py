"""Tool calls of chats: linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import stage, with_running_totals

KEY = ["conv_id", "call_id"]
CALL = [*KEY, "occurrence"]
REFERENCE = r"\$\{([A-Za-z0-9_.-]+)\}"  # ${call_id} in an argument stands for that call's result

# JSON type of an argument: how its variant schema begins.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL)", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT"}


def _numbered(rows: DataFrame, label: str) -> DataFrame:
    """Named rows once each, with ``occurrence``: how many of the same conversation and identifier come before."""
    rest = [c for c in rows.columns if c not in KEY]  # starts with turn
    rows = rows.distinct().withColumns({"__key": F.struct(*KEY), "__one": F.lit(1)})
    # An identifier may recur very often: its rows are numbered by range, not gathered.
    counted = with_running_totals(rows, ["__key", *rest], ["__one"], "__key", label)
    return counted.select(*KEY, *rest, F.col("__one_before").alias("occurrence"))


def linked(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls joined with results by conversation, identifier and ``occurrence``.

    An identifier may occur again: its first call goes with its first result,
    the second with the second, and so on by turn.  Only rows that are equal in
    every column become one.  ``link`` is 'linked', 'no_result' or 'no_call'; a
    call or result without a conversation or an identifier links with nothing.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def side(df: DataFrame, label: str) -> DataFrame:
        nameless = df.filter(~named).withColumn("occurrence", F.lit(None).cast("long"))
        return stage(_numbered(df.filter(named), label).unionByName(nameless), label)

    asked = side(calls.select(*KEY, "turn", "name", "arguments"), "calls").withColumn("__asked", F.lit(True))
    given = side(results.select(*KEY, "turn", "content"), "results").select(
        *CALL, F.col("turn").alias("result_turn"), F.col("content").alias("result"), F.lit(True).alias("__given"))
    joined = asked.join(given, CALL, "full")
    link = F.when(F.col("__asked").isNull(), "no_call").when(F.col("__given").isNull(), "no_result").otherwise("linked")
    return joined.select(*CALL, "turn", "name", "arguments", "result_turn", "result", link.alias("link"))


def _references(calls: DataFrame) -> DataFrame:
    """For each call the calls that it refers to, as ``needs`` and ``needs_occurrence``.

    Of an identifier that recurs, the latest call up to the same turn is meant,
    or else the first one.  A call that names its own identifier means an earlier turn's.
    """
    needs = F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1))))
    uses = calls.select(*CALL, "turn", needs.alias("needs"))
    uses = uses.join(calls.filter("occurrence = 0").select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"])
    uses = uses.withColumns({"__at": F.when(F.col("needs") == F.col("call_id"), -1).otherwise(1), "__one": F.lit(0)})
    there = calls.select(*CALL, "turn", F.col("call_id").alias("needs"), F.lit(0).alias("__at"), F.lit(1).alias("__one"))
    events = uses.unionByName(there).withColumn("__key", F.struct("conv_id", "needs"))
    counted = with_running_totals(events, ["__key", "turn", "__at", "call_id", "occurrence"], ["__one"], "__key", "references")
    return counted.filter("__one = 0").select(*CALL, "needs", F.greatest(F.col("__one_before") - 1, F.lit(0)).alias("needs_occurrence"))


def _chains(waits: DataFrame) -> DataFrame:
    """The calls that refer to one other only, each with the first call up its chain that doesn't, and the steps to it.

    Every round doubles how far a call sees, so a chain takes as many rounds as
    its length has binary digits.  Calls that lead into a cycle of such calls are absent.
    """
    single = stage(waits.groupBy("call").agg(F.count(F.lit(1)).alias("n"), F.min("needs").alias("needs"))
                   .filter("n = 1").select("call", "needs", F.lit(1).alias("steps")), "single-references")
    inner = single.select(F.col("call").alias("needs"), F.lit(False).alias("ended"))
    seen = stage(single.join(inner, "needs", "left").select("call", "needs", "steps", F.coalesce("ended", F.lit(True)).alias("ended")), "chains")
    before, left = None, seen.filter("not ended").count()
    while left and left != before:  # a round in which no call sees an end leaves cycles only
        further = seen.select(F.col("call").alias("needs"), F.col("needs").alias("next"), F.col("steps").alias("more"), "ended")
        moved = seen.filter("not ended").drop("ended").join(further, "needs").select(
            "call", F.col("next").alias("needs"), (F.col("steps") + F.col("more")).alias("steps"), "ended")
        seen = stage(seen.filter("ended").unionByName(moved), "chains")
        before, left = left, seen.filter("not ended").count()
    return seen.filter("ended").drop("ended")


def depths(calls: DataFrame) -> DataFrame:
    """How many calls in a row each call (conv_id, call_id, occurrence, turn, arguments) waits for: 0 if it refers to none.

    Chains of single references are shortened first.  Then each round settles
    the calls whose references are settled, and looks only at those that the
    round before settled.  Calls in a cycle, or that wait for one, are absent
    from the result.  References to unknown calls don't count.
    """
    calls = calls.filter("conv_id is not null and call_id is not null")
    needs = F.struct("conv_id", F.col("needs").alias("call_id"), F.col("needs_occurrence").alias("occurrence"))
    waits = stage(_references(calls).select(F.struct(*CALL).alias("call"), needs.alias("needs")), "call-references")
    chains = _chains(waits)
    latest = stage(calls.select(F.struct(*CALL).alias("call")).join(waits, "call", "left_anti").withColumn("depth", F.lit(0)), "settled-calls")
    ends = chains.select(F.col("call").alias("needs"), F.col("needs").alias("end"), "steps")
    waits = stage(waits.join(chains, "call", "left_anti").join(ends, "needs", "left").select(
        "call", F.coalesce("end", "needs").alias("needs"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
        F.lit(None).cast("int").alias("known")), "open-references")
    everything = latest
    while not waits.isEmpty() and not latest.isEmpty():
        done = latest.select(F.col("call").alias("needs"), "depth")
        waits = stage(waits.join(done, "needs", "left").withColumn("known", F.coalesce("known", F.col("depth") + F.col("steps"))).drop("depth"),
                      "open-references")
        latest = stage(waits.groupBy("call").agg(F.count_if(F.col("known").isNull()).alias("open"), F.max("known").alias("depth"))
                       .filter("open = 0").drop("open"), "settled-calls")
        waits = waits.join(latest, "call", "left_anti")
        everything = everything.unionByName(latest)
    along = chains.join(everything.withColumnRenamed("call", "needs"), "needs").select("call", (F.col("depth") + F.col("steps")).alias("depth"))
    return everything.unionByName(along).select("call.*", "depth")


def problem(schemas: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with ``arguments`` (JSON) of the tool ``name``; null if nothing.

    ``schemas`` gives for each tool its parameters with their JSON type and
    whether they are required.
    """
    parsed = F.try_parse_json("arguments")
    wrong = F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), "arguments are no JSON object")
    wrong = wrong.when(F.col("name").isNull() | ~F.col("name").isin(*schemas), "unknown tool")
    for tool, parameters in schemas.items():
        own = F.col("name") == tool
        given = F.json_object_keys("arguments")
        wrong = wrong.when(own & (F.size(F.array_except(given, F.array(*map(F.lit, parameters)))) > 0), "unknown parameter")
        for parameter, (kind, required) in parameters.items():
            there = F.array_contains(given, parameter)
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{parameter}']", "variant"))
            if required:
                wrong = wrong.when(own & ~there, f"{parameter} is missing")
            wrong = wrong.when(own & there & ~found.rlike(f"^{TYPES[kind]}"), f"{parameter} is no {kind}")
    return wrong


def canonical(fields: dict[str, Column]) -> Column:
    """A JSON object with sorted keys, at every level, and no blanks; null fields are left out."""
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict) -> DataFrame:
    """One row for each call, and for each result without a call, in an order that respects references.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content.  ``position`` counts
    from 0 in each conversation: by depth, then turn and identifier.  Calls in
    a reference cycle have a null depth and come last.  ``json`` holds the call
    and its result; arguments that are no valid JSON stand there as a string.
    """
    pairs = stage(linked(calls, results), "linked-calls")
    levels = depths(pairs.filter("link <> 'no_call'"))
    order = ["conv_id", "__late", "depth", "__turn", "call_id", "occurrence", "name", "arguments"]
    placed = pairs.join(levels, CALL, "left").withColumns({
        "__late": F.col("depth").isNull(), "__turn": F.coalesce("turn", "result_turn"), "__one": F.lit(1)})
    # Conversations may be long: their calls are numbered by range, not gathered.
    placed = placed.withColumn("__conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    ranked = with_running_totals(placed, ["__conv", *order[1:]], ["__one"], "__conv", "call-order")
    parsed = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    body = {"arguments": parsed, "id": F.col("call_id"), "name": F.col("name"), "result": F.col("result")}
    return ranked.select("conv_id", F.col("__one_before").alias("position"), "call_id", "name", "link", "depth",
                         F.when(F.col("link") != "no_call", problem(schemas)).alias("problem"), canonical(body).alias("json"))
