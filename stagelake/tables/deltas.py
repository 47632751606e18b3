"""Diff and patch JSON values, so that log records store only changes instead of the full state."""

from __future__ import annotations

from typing import Any


def difference(old: Any, new: Any) -> dict[str, Any]:
    """Compute the delta that :func:`apply_delta` needs to turn ``old`` into ``new``."""
    if isinstance(old, dict) and isinstance(new, dict):
        changed_keys = [key for key in new if key not in old or old[key] != new[key]]
        return {
            "drop": [key for key in old if key not in new],
            "change": {key: difference(old.get(key), new[key]) for key in changed_keys},
        }
    if _is_string_list(old) and _is_string_list(new):
        removed = set(old) - set(new)
        retained = [item for item in old if item not in removed]
        if new[: len(retained)] == retained:
            return {"drop": sorted(removed), "add": new[len(retained) :]}
    return {"set": new}


def apply_delta(old: Any, delta: dict[str, Any]) -> Any:
    """Return the result of applying ``delta`` to ``old``, without mutating ``old``."""
    if "set" in delta:
        return delta["set"]
    removed = set(delta["drop"])
    if "add" in delta:
        return (
            [item for item in old if item not in removed] if removed else old
        ) + delta["add"]
    updates = {
        key: apply_delta(old.get(key), nested_delta)
        for key, nested_delta in delta["change"].items()
    }
    return {key: value for key, value in old.items() if key not in removed} | updates


def _is_string_list(value: Any) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)
