"""Formatting conversations into training texts of limited length.

A long conversation becomes several windows. Prefix sums over the turns' lengths
cut it at turn boundaries; every window starts with the system turn and as much of
the turns before it as the history allowance holds. The loss covers what the
assistant says, once: turns that a window repeats are context only.

A turn reads ``<s>[INST]role[/INST]text</s>``. Where a text itself contains one of
these marks, a backslash goes behind its first character, and one more where there
are some already, so that texts can be read back exactly.

Built-in expressions only; one shuffle by conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII characters that are taken for one token where no tokenizer counts them.
CHARS_PER_TOKEN = 4

_MARK = r"(/?s>|/?INST\])"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: four ASCII characters make one, each further UTF-8 byte of a character counts for two and a half.

    So a Chinese character is one and a half tokens, as in vocabularies of bytes.
    """
    return F.ceil((2 * F.length(text) + 5 * (F.octet_length(text) - F.length(text))) / (2 * CHARS_PER_TOKEN))


def chat_windows(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 512, target_role: str = "assistant", tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Training windows of conversations given as rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``window`` (rising within a conversation), ``text``,
    ``n_repeated`` (turns at its start that an earlier window has), ``loss`` (structs
    of the first character, from 0, and the one after the last, of each target). A
    window keeps within ``max_tokens`` unless a single turn or the system turn doesn't
    leave room. ``tokens`` counts the tokens of formatted turns; give one that uses the
    model's tokenizer to keep the budget exactly. Missing texts and roles count as empty; turns of equal number are
    ordered by role and text; repeated rows are turns of their own; rows without a
    conversation id form one. The system turn is the first turn if that is its role.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<s>[INST]"), _escaped(role), F.lit("[/INST]"))
    pieces = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.length(head).alias("head"), F.concat(head, _escaped(text), F.lit("</s>")).alias("piece"))
    pieces = pieces.withColumn("tokens", F.greatest(tokens(F.col("piece")).cast("bigint"), F.lit(1)))

    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = conversation.rowsBetween(Window.unboundedPreceding, -1)
    of_system = lambda column: F.when(F.first("role").over(conversation) == "system", F.first(column).over(conversation))
    placed = pieces.select(
        "conv_id",
        "role",
        "head",
        "piece",
        "tokens",
        F.row_number().over(conversation).alias("place"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"),
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("char_start"),
        of_system("piece").alias("system"),
        F.coalesce(of_system("tokens"), F.lit(0)).alias("system_tokens"),
    )
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.col("system_tokens"), F.lit(1))
    # Turns within one stretch of three quarters of the room share a window. An eighth at either end
    # is for a turn across the boundary; one that is too long for both neighbours has its own window.
    stretch, spare = F.greatest(F.floor(room * 3 / 4), F.lit(1)), F.floor(room / 8)
    stop = F.col("start") + F.col("tokens")
    cell, last_cell = F.floor(F.col("start") / stretch), F.floor((stop - 1) / stretch)
    window = (
        F.when((cell == last_cell) | (stop - (cell + 1) * stretch <= spare), 2 * cell)
        .when(last_cell * stretch - F.col("start") <= spare, 2 * last_cell)
        .otherwise(2 * last_cell - 1)
    )
    windows = placed.withColumn("window", window)

    # The first turn of a window carries what the window repeats: all turns before it that begin within the allowance.
    by_start = Window.partitionBy("conv_id").orderBy("start")
    earlier = F.collect_list(F.struct("place", "start", "piece")).over(by_start.rangeBetween(-max(history_tokens, 1), -1))
    opens = F.coalesce(F.lag("window").over(by_start) != F.col("window"), F.lit(True))
    windows = windows.withColumn("earlier", F.when(opens, earlier))

    target = F.when(F.col("role") == target_role, F.struct((F.col("char_start") + F.col("head")).alias("first"), (F.col("char_start") + F.length("piece") - 4).alias("stop")))
    turn = F.struct("place", "start", "char_start", "piece", target.alias("target"))
    grouped = windows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"), F.first("earlier", ignorenulls=True).alias("earlier"))
    joined = grouped.withColumn("begin", F.get("turns", F.lit(0)))
    is_system = F.col("system").isNotNull() & (F.col("begin")["place"] > 1)
    history = F.filter("earlier", lambda t: (t["start"] >= F.col("begin")["start"] - history_tokens) & (F.col("system").isNull() | (t["place"] > 1)))
    repeated = F.concat(F.when(is_system, F.array("system")).otherwise(F.array().cast("array<string>")), F.transform(history, lambda t: t["piece"]))
    ready = joined.withColumn("repeated", repeated).withColumn("shift", F.length(F.array_join("repeated", "")) - F.col("begin")["char_start"])
    spans = F.transform(F.filter("turns", lambda t: t["target"].isNotNull()), lambda t: F.struct((t["target"]["first"] + F.col("shift")).alias("first"), (t["target"]["stop"] + F.col("shift")).alias("stop")))
    return ready.select(
        "conv_id",
        "window",
        F.concat(F.array_join("repeated", ""), F.array_join(F.transform("turns", lambda t: t["piece"]), "")).alias("text"),
        F.size("repeated").alias("n_repeated"),
        spans.alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of structs ``role`` and ``text``."""
    pieces = F.split(text, "</s>")
    parts = lambda piece: F.split(F.substr(piece, F.lit(10)), r"\[/INST\]")
    read = lambda piece: F.struct(_unescaped(F.get(parts(piece), F.lit(0))).alias("role"), _unescaped(F.get(parts(piece), F.lit(1))).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line
    feed for each turn that isn't repeated), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss) and ``formatted_chars`` (of all windows).
    """
    turns = read_turns(F.col("text"))
    new = F.slice("turns", F.col("n_repeated") + 1, F.size("turns"))
    learned = F.transform("loss", lambda span: _unescaped(F.substr("text", span["first"].cast("int") + 1, (span["stop"] - span["first"]).cast("int"))))
    read = windows.withColumn("turns", turns).select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join(learned, "").alias("learned"),
        ).alias("part"),
        (F.size("turns") - F.col("n_repeated")).alias("n_turns"),
        F.length("text").alias("n_chars"),
    )
    whole = read.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    said, learned = (F.array_join(F.transform("parts", lambda p: p[field]), "") for field in ("said", "learned"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return whole.select("conv_id", "n_turns", sha(said).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"), sha(learned).alias("loss_sha256"), "formatted_chars")
