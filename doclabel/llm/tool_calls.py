"""Validate a message's tool calls and sort them in dependency order."""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from doclabel.llm import json_values


@dataclass
class ToolCall:
    """A validated call. ``needs`` lists the ids of calls whose results its arguments reference."""

    id: str | None
    json: str
    needs: list[str]
    problems: list[str]


def validate_call(raw_call: Mapping, tools: Mapping[str, Mapping]) -> ToolCall:
    """Validate a logged call against its tool's schema and serialise it as a canonical message.

    Null or empty arguments default to an empty object. Malformed ones are kept as a JSON string.
    """
    call_id = raw_call["id"]
    name = raw_call["name"]
    raw_arguments = raw_call["arguments"] or "{}"
    errors = [] if name in tools else ["unknown_tool"]
    try:
        arguments = json_values.parse(raw_arguments)
    except ValueError:
        arguments = raw_arguments
        errors.append("malformed_arguments")
    else:
        violations = json_values.find_violations(arguments, tools.get(name, True))
        errors += [f"invalid_arguments: {violation}" for violation in violations]
    call = {"id": call_id, "name": name, "arguments": arguments}
    message = json_values.canonical({"role": "assistant", "tool_call": call})
    return ToolCall(
        call_id, message, sorted(set(json_values.find_references(arguments))), errors
    )


def sort_topologically(calls: Sequence[ToolCall]) -> list[ToolCall]:
    """Sort calls topologically with Kahn's algorithm, breaking ties by log order.

    Calls in or downstream of a cycle come last and are flagged with ``dependency_cycle``. Each
    call's ``needs`` is updated to keep only dependencies not resolved within this message.
    """
    index_by_id = {call.id: i for i, call in reversed(list(enumerate(calls)))}
    dependants: list[list[int]] = [[] for _ in calls]
    in_degree = [0] * len(calls)
    for i, call in enumerate(calls):
        for dep_id in index_by_id.keys() & call.needs:
            dependants[index_by_id[dep_id]].append(i)
            in_degree[i] += 1
        call.needs = [dep_id for dep_id in call.needs if dep_id not in index_by_id]

    ready = [i for i, n in enumerate(in_degree) if n == 0]
    sorted_calls = []
    while ready:
        i = heapq.heappop(ready)
        sorted_calls.append(calls[i])
        for dependant in dependants[i]:
            in_degree[dependant] -= 1
            if in_degree[dependant] == 0:
                heapq.heappush(ready, dependant)
    blocked_calls = [call for call, n in zip(calls, in_degree) if n]
    for call in blocked_calls:
        call.problems.append("dependency_cycle")
    return sorted_calls + blocked_calls
