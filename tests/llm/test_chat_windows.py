"""Formatted conversations read back, within their budget, with every target learned once."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from clickrank.llm.byte_bpe import PATTERN, read_ranks, vocabulary_path
from clickrank.llm.chat_windows import CHARS_PER_TOKEN, chat_windows, read_turns, window_digests

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up_turns():
    """Made-up chat turns, some with the template's own marks in them."""
    rng = random.Random(4)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", r"<\/s>", r"[\\INST]", "<", "[", "\\", "é", "ok ", "\n", "$1", "<|x|>", "s>"]
    rows = []
    for conv in range(12):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 30)
        rows += [(conv, i, role, "".join(rng.choice(bits) for _ in range(rng.randrange(60)))) for i, role in enumerate(roles)]
    rows += [(20, 0, "user", None), (21, 0, None, "who"), (21, None, "assistant", "x" * 9000), (22, 0, "assistant", "a"), (22, 0, "assistant", "a"), (None, 1, "user", ""), (-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    return rows


def by_hand(rows):
    first = lambda x: (x is not None, x)
    sha, out = lambda text: hashlib.sha256(text.encode()).hexdigest(), {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (first(r[0]), first(r[1]), r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    learned = {conv: "".join(t for r, t in turns if r == "assistant") for conv, turns in out.items()}
    return sorted([(conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned[conv]), sha(learned[conv])) for conv, turns in out.items()], key=repr)


@pytest.mark.parametrize("budget", [(2048, 512), (200, 60), (40, 0)])
def test_reads_back(spark, budget):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    windows = chat_windows(turns, *budget)
    found = [(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in window_digests(windows).collect()]
    assert sorted(found, key=repr) == by_hand(rows)
    for r in windows.select("text", "n_repeated", read_turns(windows.text).alias("turns"), "loss").collect():
        assert len(r.text) <= CHARS_PER_TOKEN * budget[0] or len(r.turns) - r.n_repeated == 1 or r.turns[0].role == "system"
        assert len(r.loss) == sum(t.role == "assistant" for t in r.turns[r.n_repeated :])
    systems = {c for c, _, role, _ in rows if role == "system"}
    assert all(r.text.startswith("<s>[INST]system") for r in windows.filter(windows.conv_id.isin(*systems)).collect())


@pytest.mark.parametrize("system", [False, True])
def test_history_fills_its_allowance(spark, system):
    # Made-up turns of 100 tokens each.
    roles = ["system"] * system + ["user", "assistant"] * 40
    rows = [(1, i, role, f"{i:03d}" + "x" * (400 - len(f"<s>[INST]{role}[/INST]</s>") - 3), "x") for i, role in enumerate(roles)]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA)).orderBy("window")
    seen = 0
    for r in windows.select("n_repeated", read_turns(windows.text).alias("turns")).collect():
        numbers = [int(t.text[:3]) for t in r.turns]
        assert r.n_repeated == (min(seen, 5 + system) if seen else 0)
        assert numbers[system and seen > 0 :] == list(range(seen - r.n_repeated + (system and seen > 0), seen + len(numbers) - r.n_repeated))
        seen += len(numbers) - r.n_repeated
    assert seen == len(rows)


def test_no_window_for_a_short_turn_alone(spark):
    # Made-up turns of 100 tokens each.
    rows = [(1, i, role, "x" * (400 - len(f"<s>[INST]{role}[/INST]</s>")), "x") for i, role in enumerate(["user", "assistant"] * 100)]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA)).orderBy("window").select("n_repeated", "loss", read_turns(F.col("text")).alias("turns")).collect()
    assert all(len(r.turns) - r.n_repeated >= 10 and r.loss for r in windows[:-1])


@pytest.mark.parametrize("exact", [False, True])
def test_budget_in_tokens_of_a_vocabulary(spark, exact):
    vocabulary = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path()), special_tokens={})
    # A made-up conversation in Chinese.
    bits = ["今天的天气很好", "我们一起去公园散步吧", "请问这个问题应该怎么解决", "首先需要检查网络连接", "然后重新启动电脑", "谢谢你的帮助", "这本书介绍了中国的历史", "他在上海工作了三年"]
    rng = random.Random(5)
    rows = [(1, i, role, "，".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) + "。", "x") for i, role in enumerate(["user", "assistant"] * 60)]

    @F.udf("int")
    def counted(text):
        return len(vocabulary.encode_ordinary(text))

    turns = spark.createDataFrame(rows, SCHEMA)
    windows = (chat_windows(turns, tokens=counted) if exact else chat_windows(turns)).collect()
    sizes = [len(vocabulary.encode_ordinary(r.text)) for r in windows]
    assert max(sizes) <= 2048 and sum(sizes) > 1000 * len(sizes)


def test_empty_table(spark):
    assert window_digests(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0
