"""Tool calls against the schemas of their tools, and results that no call asked for."""

import pytest

from transitlens.llm import tool_calls

PARAMETERS = "array<struct<name:string,type:string,required:boolean,items:string,values:array<string>>>"
TOOL = [("n", "integer", False, None, None), ("tags", "array", False, "string", None), ("unit", "string", False, None, ['"km"', '"mi"']),
        ("box", "object", False, None, None), ("box.width", "number", True, None, None), ("box.edge", "object", False, None, None),
        ("box.edge.colour", "string", True, None, None), ("free", "object", False, None, None)]

# Made-up arguments and the problems that a reader of the schema above would name.
CASES = {
    '{"n": 1.0}': [], '{"n": 123456789012345678901234567890}': [], '{"n": -7}': [], '{"n": 1e3}': [],
    '{"n": 1.5}': ["wrong type: n"], '{"n": "1"}': ["wrong type: n"], '{"n": null}': ["wrong type: n"], '{"n": true}': ["wrong type: n"],
    '{"tags": []}': [], '{"tags": ["a", "b"]}': [], '{"tags": ["a", 1]}': ["wrong type: tags"], '{"tags": "a"}': ["wrong type: tags"],
    '{"unit": "km"}': [], '{"unit": "yd"}': ["not allowed: unit"], '{"free": {"any": 1}}': [],
    '{"box": {"width": 1.5}}': [], '{"box": {}}': ["missing: box.width"], '{"box": {"width": "w", "depth": 1}}': ["unknown: box.depth", "wrong type: box.width"],
    '{"box": {"width": 1, "edge": {}}}': ["missing: box.edge.colour"], '{"box": {"width": 1, "edge": {"colour": "red", "x": 1}}}': ["unknown: box.edge.x"],
    '{"box": 5}': ["wrong type: box"], '{"width": 1}': ["unknown: width"], '{}': [], '{"n": {"$result": "r"}}': [],
    '[1]': ["arguments are not an object"], '{"n": ': ["arguments are not JSON"],
}


@pytest.fixture
def frames(spark):
    def made(calls, results, tools=((("f"), TOOL),)):
        return (spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
                spark.createDataFrame(list(tools), f"name string, parameters {PARAMETERS}"))

    return made


def test_arguments_are_held_against_the_whole_schema(frames):
    calls = [(1, i, f"c{i}", "f", arguments) for i, arguments in enumerate(CASES)]
    got = tool_calls.linked_calls(*frames(calls, [(1, c[2], 99, "done") for c in calls])).collect()
    told = {r.turn: [p for p in r.problems if p != "no order"] for r in got}
    assert {arguments: sorted(told[i]) for i, arguments in enumerate(CASES)} == {a: sorted(p) for a, p in CASES.items()}


def test_results_without_a_call_keep_a_row(frames):
    results = [(1, "a", 2, "kept"), (1, "lost", 3, 'say "hi"'), (1, None, 4, "no id"), (2, "a", 5, None)]
    got = tool_calls.linked_calls(*frames([(1, 1, "a", "f", "{}")], results)).collect()
    assert {(r.conv_id, r.turn): (r.problems, r.message) for r in got} == {
        (1, 1): ([], '{"arguments":{},"id":"a","name":"f","result":"kept"}'),
        (1, 3): (["no call"], '{"id":"lost","result":"say \\"hi\\""}'), (1, 4): (["no call"], '{"result":"no id"}'),
        (2, 5): (["no call"], '{"id":"a"}')}


def test_empty_tables_give_no_calls(frames):
    assert tool_calls.linked_calls(*frames([], [], ())).count() == 0
