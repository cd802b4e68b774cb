"""Pure-Python reference implementation of the per-document audit rules, written for clarity rather than speed."""

from __future__ import annotations

import json
import re

ARN_KEYS = {"aws:principalarn", "aws:sourcearn"}
ACCOUNT_KEYS = {
    "aws:principalaccount",
    "aws:sourceaccount",
    "aws:sourceowner",
    "kms:calleraccount",
}


def parse_json(text: str | None, expected_type: type) -> dict | list | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def as_list(value: object) -> list:
    return value if isinstance(value, list) else [value]


def as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def entries(value: object) -> list[str]:
    scalars = (item for item in as_list(value) if isinstance(item, str | int | float))
    return [item if isinstance(item, str) else json.dumps(item) for item in scalars]


def arn_account(arn: str) -> str:
    return "".join(arn.split(":")[4:5])


def principals(statement: dict) -> list[str]:
    principal = statement.get("Principal")
    return ["*"] if principal == "*" else entries(as_object(principal).get("AWS"))


def statement_grantees(statement: dict) -> set[str]:
    if statement.get("Effect") != "Allow":
        return set()
    principal_accounts = {
        name if re.fullmatch(r"\*|[0-9]+", name) else arn_account(name)
        for name in principals(statement)
    }
    condition_accounts = {
        arn_account(entry) if entry.startswith("arn:") else entry
        for operator, keys in (
            ("StringEquals", ACCOUNT_KEYS | ARN_KEYS),
            ("ArnEquals", ARN_KEYS),
        )
        for key, value in as_object(
            as_object(statement.get("Condition")).get(operator)
        ).items()
        if key.lower() in keys
        for entry in entries(value)
    }
    return {
        b if a == "*" else a
        for a in principal_accounts
        for b in condition_accounts or {"*"}
        if a == "*" or b in ("*", a)
    }


def policy_grantees(text: str) -> set[str] | None:
    document = parse_json(text, dict)
    if document is None:
        return None
    return {
        grantee
        for item in as_list(document.get("Statement"))
        for grantee in statement_grantees(as_object(item))
    }


def normalize_policy(text: str) -> dict | None:
    document = parse_json(text, dict)
    if document is None:
        return None
    document["Statement"] = (
        [] if document.get("Statement") is None else as_list(document["Statement"])
    )
    for statement in map(as_object, document["Statement"]):
        if statement.get("Principal") == "*":
            statement["Principal"] = {"AWS": "*"}
        principal = as_object(statement.get("Principal"))
        if "AWS" in principal:
            principal["AWS"] = [
                (
                    f"arn:aws:iam::{name}:root"
                    if re.fullmatch("[0-9]+", str(name))
                    else name
                )
                for name in as_list(principal["AWS"])
            ]
    return document
