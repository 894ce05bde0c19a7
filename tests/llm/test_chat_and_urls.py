"""Chat format round trips and dated URL lists, over made-up turns and hosts."""

import datetime as dt

from luftgeld.llm.chat_format import format_conversations, learned_text, read_turns
from luftgeld.llm.url_lists import screen_captures


def test_turns_are_read_back_as_they_were(spark):
    tricky = ["<|end|>", "<||end|>", "<", "|turn|>", "<|<|part|>", "a<|turn|>user<|text|>b", "", None, "é\n</s>[INST]"]
    turns = [(1, n, "assistant" if n % 3 else "user", text) for n, text in enumerate(tricky)]
    turns += [(2, 1, "assistant", "b"), (2, 0, None, "a"), (2, None, "<|x|>", "first"), (3, 0, "user", "x" * 100_000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    formatted = format_conversations(frame)
    rows = formatted.select("conv_id", read_turns(formatted.formatted).alias("turns"), learned_text(formatted.formatted, formatted.loss_spans).alias("learned"), "formatted").collect()
    for row in rows:
        own = sorted((t for t in turns if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [tuple(t) for t in row.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert row.learned == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert next(r for r in rows if r.conv_id == 1).formatted.count("<|turn|>") == 6
    assert format_conversations(frame.limit(0)).count() == 0


def test_captures_follow_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.test", "block", day(10)), ("Bad.test/", "removed", day(50)), ("bad.test", "block", day(90)), ("ok.bad.test", "allow", day(0)), ("shop.test/x", "block", day(20)), ("tie.test", "allow", day(1)), ("tie.test", "block", day(1)), (None, "block", day(1))]
    asked = [("http://www.bad.test/a", n, n >= 10 and not 50 <= n < 90) for n in (0, 9, 10, 49, 50, 89, 90, 400)]
    asked += [("https://ok.bad.test:80/p?q", 20, False), ("http://shop.test/x/y#z", 20, True), ("http://shop.test/xy", 30, False), ("http://TIE.test", 2, True), ("http://notbad.test", 20, False), (None, 5, False), ("", 5, False)]
    captures = spark.createDataFrame([(url, day(n), blocked) for url, n, blocked in asked * 2], "url string, fetched_at timestamp, rule boolean")
    rows = screen_captures(captures, spark.createDataFrame(entries, "rule string, effect string, listed_at timestamp"))
    assert rows.count() == 2 * len(asked) and rows.where("blocked <> rule").collect() == []
    assert screen_captures(captures.limit(0), spark.createDataFrame(entries, "rule string, effect string, listed_at timestamp")).count() == 0
