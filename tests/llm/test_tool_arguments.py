"""Tool arguments that JSON allows or that models get wrong."""

import json

from stratocast.llm import chat

SCHEMA = {"type": "object", "properties": {"q": {"type": ["string", "null"]}, "none": {"type": "null"}, "n": {"type": "number"}}}


def test_odd_arguments_are_judged_and_written(spark):
    # Tool calls made up for this test, some of them deliberately broken.
    deep = '{"q":' + "[" * 100_000 + "]" * 100_000 + "}"
    arguments = {"half": r'{"q": "\ud800x"}', "deep": deep, "none": '{"q": null, "none": null}', "wrong": '{"none": 1}',
                 "nan": '{"n": NaN}', "huge": '{"n": 1e999}', "flag": '{"n": true}', "missing": None}
    calls = spark.createDataFrame([(1, 1, k, "t", v, []) for k, v in arguments.items()],
                                  "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = spark.createDataFrame([(1, k, "x") for k in arguments], "conv_id long, call_id string, content string")
    got = {r.call_id: r for r in chat.format_messages(messages, calls, results, {"t": SCHEMA}).where("part = 1").collect()}
    assert {k for k, r in got.items() if r.status == "ok"} == {"half", "none"}
    written = {k: json.loads(r.json)["tool_call"]["arguments"] for k, r in got.items()}
    assert written["half"] == {"q": "\ud800x"} and written["none"] == {"q": None, "none": None}
    assert written["deep"] == deep and written["nan"] == arguments["nan"] and written["huge"] == arguments["huge"]
