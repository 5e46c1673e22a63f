"""Reference conversation repair for testing the run-length version. Works row by row and compares full audits."""

import hashlib
import re

from rallylab.llm.role_edits import EditCosts

WHITESPACE = " \t\n\x0b\x0c\r"
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_violations(rows):
    violations = []
    for index, (role, text) in enumerate(rows):
        last_char = text.rstrip(WHITESPACE)[-1:]
        violations.append(
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in rows[:index]
                else "-" if last_char in ".!?" else "t"
            )
        )
    return violations


def cheapest(rows, violations, costs=EditCosts()):
    """Return the minimum-cost repair as (cost, audit, repaired rows).

    Uses dynamic programming, keeping the best candidate for each prefix of role initials.
    """

    def prune(candidates):
        best_by_prefix = {}
        for candidate in sorted(candidates):
            initials = "".join(role[:1] or "x" for role, _ in candidate[2])
            if VALID_PREFIX_PATTERN.fullmatch(initials):
                best_by_prefix.setdefault(initials, candidate)
        return best_by_prefix

    def with_insertions(candidates):
        for _ in range(3):
            extended = [
                (cost + costs.insert, audit + "I", (*repaired, (role, "")))
                for cost, audit, repaired in candidates.values()
                for role in ("user", "assistant")
            ]
            candidates = prune([*candidates.values(), *extended])
        return candidates

    candidates = {"": (0, "", ())}
    for (role, text), violation in zip(rows, violations):
        truncation_cost = costs.truncated * (violation == "t")
        edits = [("D", costs.delete, ())]
        if violation not in "bd":
            edits += [("K", truncation_cost, ((role, text),))]
            edits += [
                ("R", costs.rerole + truncation_cost, ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        candidates = prune(
            (cost + edit_cost, audit + edit_code, repaired + turn)
            for cost, audit, repaired in with_insertions(candidates).values()
            for edit_code, edit_cost, turn in edits
        )
    return min(
        candidate
        for initials, candidate in with_insertions(candidates).items()
        if WELL_FORMED_PATTERN.fullmatch(initials)
    )


def build_report_row(conv_id, turns):
    """Build the expected report row for one conversation from (turn, role, text) tuples in any order."""
    sorted_turns = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    )
    rows = [row[2:] for row in sorted_turns]
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    violations = find_violations(rows)
    cost, audit, repaired = cheapest(rows, violations)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, "bdt"),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in zip(rows, rows[1:])
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
