"""Reconstruct conversation threads from email and forum messages using only their quoted text.

Each message is split into passages by quote level. Passages are hashed ignoring case, whitespace and punctuation, so
they still match after line rewrapping. A quoted passage is joined to the latest earlier message that wrote it, and
a reply's parent is the message it quotes at the lowest level. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import as_column, evaluate_once
from tallyhouse.llm.columns import null_to_empty, stripped
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.temporal import lookup_as_of
from tallyhouse.storage.scratch import IterationCheckpointer, materialize, materialized

_QUOTE_PREFIX_PATTERN = r"\A {0,3}>[> \t]*+"
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iU)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,120}:\s*+\z"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]++"
_PASSAGE_FIELDS = ("hash", "chars", "weak")


def link_conversations(
    messages: DataFrame, forum: Column | str | None = None, min_line_chars: int = 20
) -> DataFrame:
    """Link rows of ``message_id``, ``sent``, ``author`` and ``text`` into conversation turns.

    The output keeps these columns, strips quotes and attribution lines from ``text``, and adds:

    - ``parent_id`` and ``quote_level``: the message being replied to and the level at which it is quoted. The lowest
      level with a matched original is used, so a reply to a missing message links to its grandparent. Within a level,
      candidates are ranked by quoted character count, then by recency. Both are null for a root message.
    - ``conversation_id``: the root message's id, and ``depth``: the number of reply links from the root.
    - ``turn``: the zero-based position in the conversation in send order, so a reply always follows its parent.

    Both paragraphs and single lines are matched. Unrelated messages often share lines with fewer than
    ``min_line_chars`` alphanumeric characters, so these are used only when a reply has no other matched quote.
    If ``forum`` is set, messages are linked only within a forum. ``sent`` can be any orderable type; nulls sort first
    and ties are broken by id. Rows with a null id are dropped, and duplicate ids keep the earliest row. Null text is
    treated as empty, long text is not truncated, and null authors are preserved. Other columns are ignored, and empty
    input produces empty output.

    Each quoted passage joins to exactly one original, even if it was written many times, and no step collects a whole
    conversation. Quoted text is never shuffled and unquoted text is shuffled once. All other steps process only a few
    numeric values per row.
    """
    scope = F.lit(None) if forum is None else as_column(forum)
    parsed = evaluate_once(
        _parse_quote_levels("text"),
        lambda lines: _parse_message(lines, scope.cast("string"), min_line_chars),
    )
    posts = messages.filter("message_id IS NOT NULL").select(
        "message_id", "sent", "author", F.inline(F.array(parsed))
    )
    posts = materialize(posts.withColumn("post", F.monotonically_increasing_id()))
    timeline = materialize(_build_timeline(posts))
    post_order = timeline.select("post", "moment")

    with materialized(_find_matched_quotes(posts, post_order)) as quotes:
        parents = _resolve_parents(
            _with_originals(quotes, _find_original_passages(posts, post_order))
        )
        with materialized(post_order.join(parents, "moment", "left")) as replies:
            ranked = with_global_rank(
                replies.join(_resolve_roots(replies), "moment"),
                [F.col("root"), F.col("moment")],
            )

    roots = (
        ranked.filter("depth = 0").select("moment", "place").join(timeline, "moment")
    )
    roots = roots.selectExpr(
        "moment AS root", "message_id AS conversation_id", "place AS first_place"
    )
    turns = lookup(ranked, roots, "root", "inner").withColumn(
        "turn", F.expr("place - first_place")
    )
    turns = lookup(
        turns,
        timeline.selectExpr("moment AS parent", "message_id AS parent_id"),
        "parent",
    )
    return turns.join(posts, "post").select(
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        "quote_level",
        "depth",
        "sent",
        "author",
        "text",
    )


def format_transcripts(
    turns: DataFrame, turns_per_part: int = 64, template: str = "<|%s|>\n%s<|end|>"
) -> DataFrame:
    """Format the turns of :func:`link_conversations` as ``conversation_id``, ``part``, ``n_turns`` and ``chat``.

    ``template`` takes each turn's author ("unknown" if null) and text. Conversations with more than
    ``turns_per_part`` turns are split into multiple parts to bound the row size.
    """
    rendered = F.format_string(
        template, F.coalesce(F.col("author").cast("string"), F.lit("unknown")), "text"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", rendered.alias("rendered")))
    )["rendered"]
    parts = turns.groupBy(
        "conversation_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    return parts.agg(
        F.count("*").alias("n_turns"), F.concat_ws("\n", sorted_turns).alias("chat")
    )


def _remove_characters(text: Column, *characters: str) -> Column:
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def _parse_quote_levels(text: str) -> Column:
    """Parse each non-attribution line into ``line``, quote ``level`` and ``gist`` (its lowercased alphanumerics)."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.when(
            line.contains(">"), F.length(_remove_characters(prefix, " ", "\t"))
        ).otherwise(0)
        # Most removed characters are spaces, which a literal replace strips faster than the regex.
        normalized = F.regexp_replace(
            _remove_characters(F.lower(line), " "), _NON_ALPHANUMERIC_PATTERN, ""
        )
        return F.struct(
            line.alias("line"), level.alias("level"), normalized.alias("gist")
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            level_after_blank = F.when(
                next_line["gist"] == "", F.get(lines, index + 2)["level"]
            )
            precedes_quote = (
                F.greatest(next_line["level"], level_after_blank, F.lit(0))
                > line["level"]
            )
            return precedes_quote & line["line"].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return evaluate_once(
        F.transform(F.split(null_to_empty(text), r"\r?\n"), parse_line),
        drop_attributions,
    )


def _parse_message(lines: Column, forum: Column, min_line_chars: int) -> Column:
    """Extract a message's unquoted ``text``, its ``written`` and ``quoted`` passages, and a full-text ``digest``."""

    def build_passage(level: Column, normalized: Column) -> Column:
        return F.struct(
            level.alias("level"),
            F.xxhash64(forum, normalized).alias("hash"),
            F.length(normalized).alias("chars"),
        )

    def mark_paragraph(line: Column, index: Column) -> Column:
        previous_line = F.get(lines, index - 1)
        is_continuation = (previous_line["level"] == line["level"]) & (
            previous_line["gist"] != ""
        )
        return F.when(is_continuation, line["gist"]).otherwise(
            F.concat(F.lit("\n"), line["level"], F.lit(" "), line["gist"])
        )

    def flag_weak_passages(paragraphs: Column) -> Column:
        # A quoted paragraph may be a single line of the original, so short paragraphs are also emitted as weak.
        single_lines = F.transform(
            lines, lambda line: build_passage(line["level"], line["gist"])
        )
        candidates = F.concat(paragraphs, single_lines)
        return F.concat(
            F.transform(
                paragraphs, lambda passage: passage.withField("weak", F.lit(False))
            ),
            F.transform(
                candidates,
                lambda passage: passage.withField(
                    "weak", passage["chars"] < min_line_chars
                ),
            ),
        )

    def deduplicate_sorted(items: Column) -> Column:
        return F.filter(
            items, lambda item, index: ~item.eqNullSafe(F.get(items, index - 1))
        )

    # Encode each paragraph as one "<level> <gist>" line to group the lines in a single pass.
    paragraph_lines = F.array_remove(
        F.split(F.concat_ws("", F.transform(lines, mark_paragraph)), "\n"), ""
    )
    paragraphs = F.transform(
        paragraph_lines,
        lambda line: build_passage(
            F.substring_index(line, " ", 1).cast("int"),
            F.substring_index(line, " ", -1),
        ),
    )
    passages = F.filter(
        evaluate_once(paragraphs, flag_weak_passages),
        lambda passage: passage["chars"] > 0,
    )
    unquoted_text = evaluate_once(
        F.concat_ws("\n", F.filter(lines, lambda line: line["level"] == 0)["line"]),
        stripped,
    )
    return evaluate_once(
        evaluate_once(F.sort_array(passages), deduplicate_sorted),
        lambda distinct_passages: F.struct(
            unquoted_text.alias("text"),
            F.filter(distinct_passages, lambda passage: passage["level"] == 0).alias(
                "written"
            ),
            F.filter(distinct_passages, lambda passage: passage["level"] > 0).alias(
                "quoted"
            ),
            F.xxhash64(forum, "text").alias("digest"),
        ),
    )


def _build_timeline(posts: DataFrame) -> DataFrame:
    """Keep the earliest ``post`` per ``message_id`` and assign a ``moment``, an id that increases in send order."""
    earliest = F.min(F.struct("sent", "author", "digest", "post"))
    deduplicated = posts.groupBy("message_id").agg(
        earliest["sent"].alias("sent"), earliest["post"].alias("post")
    )
    ordered = deduplicated.repartitionByRange(
        "sent", "message_id"
    ).sortWithinPartitions("sent", "message_id")
    return ordered.select(
        "message_id", "post", F.monotonically_increasing_id().alias("moment")
    )


def _find_original_passages(posts: DataFrame, post_order: DataFrame) -> DataFrame:
    """Return one row per unquoted passage and ``moment`` at which it was written."""
    return (
        posts.select("post", "written")
        .join(post_order, "post")
        .select("moment", F.inline("written"))
        .drop("level")
    )


def _find_matched_quotes(posts: DataFrame, post_order: DataFrame) -> DataFrame:
    """Return quotes that match an earlier passage, with the ``last`` moment that passage was written overall.

    ``weak`` matches are kept only for messages with no other match.
    """
    spans = _find_original_passages(posts, post_order).groupBy(*_PASSAGE_FIELDS)
    spans = spans.agg(F.min("moment").alias("first"), F.max("moment").alias("last"))
    quotes = lookup(
        posts.select("post", F.inline("quoted")), spans, _PASSAGE_FIELDS, "inner"
    ).join(post_order, "post")
    matched = quotes.filter("first < moment").withColumn(
        "all_weak", F.min("weak").over(Window.partitionBy("post"))
    )
    return matched.filter("all_weak OR NOT weak").select(
        "moment", "level", *_PASSAGE_FIELDS, "last"
    )


def _with_originals(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Set each quote's ``parent`` to the latest earlier moment at which its passage was written.

    This is usually the passage's last occurrence. Only passages written again after being quoted need an as-of join,
    which is range-partitioned over a global sort order so that very common passages do not cause skew.
    """
    resolved = quotes.filter("last < moment")
    unresolved = quotes.filter("last >= moment")
    resolved = resolved.selectExpr("moment", "level", "chars", "last AS parent")
    if unresolved.isEmpty():
        return resolved
    passage_key = F.struct(*_PASSAGE_FIELDS).alias("passage")
    probes = unresolved.select(
        "moment", "level", "chars", passage_key, (F.col("moment") - 1).alias("by")
    )
    candidates = lookup(
        originals,
        unresolved.select(*_PASSAGE_FIELDS).distinct(),
        _PASSAGE_FIELDS,
        "left_semi",
    )
    matches = lookup_as_of(
        probes,
        candidates.select(passage_key, F.col("moment").alias("by")),
        "passage",
        "parent",
        stamp="by",
    )
    return resolved.union(
        lookup(probes, matches, ["passage", "by"], "inner").select(*resolved.columns)
    )


def _resolve_parents(quotes: DataFrame) -> DataFrame:
    """Select the ``parent`` and ``quote_level`` of each message that quotes an earlier one."""
    candidates = quotes.groupBy("moment", "level", "parent").agg(
        F.sum("chars").alias("chars")
    )
    best = F.max(F.struct(-F.col("level"), "chars", "parent", "level"))
    return candidates.groupBy("moment").agg(
        best["parent"].alias("parent"), best["level"].alias("quote_level")
    )


def _resolve_roots(replies: DataFrame) -> DataFrame:
    """Find each message's ``root`` and ``depth`` by pointer jumping, doubling the distance each iteration."""
    ancestors = replies.selectExpr(
        "moment",
        "coalesce(parent, moment) AS ancestor",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    checkpointer = IterationCheckpointer()
    while not (unresolved := ancestors.filter("NOT arrived")).isEmpty():
        next_hops = ancestors.toDF(
            "ancestor", "next_ancestor", "further", "next_arrived"
        )
        updated = lookup(unresolved, next_hops, "ancestor", "inner")
        updated = updated.selectExpr(
            "moment", "next_ancestor", "depth + further", "next_arrived"
        )
        ancestors = checkpointer.store(ancestors.filter("arrived").union(updated))
    return ancestors.selectExpr("moment", "ancestor AS root", "depth")
