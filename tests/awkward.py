"""Generate a random organization of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from grantlens.model import SHARE_KINDS
from grantlens.sources import schemas
from tests.estate import OWNER, Estate, allow, at, deny, policy, role_arn, root

MEMBERS = (OWNER, "200", "201", "007", "1234", "9é9", "200")
ACCOUNTS = (
    *MEMBERS,
    "900",
    "901",
    "902",
    "2001",
    "20",
    "1243",
    " 200",
    "9e9",
    "",
    "unknown",
)
ROLES = tuple(role_arn(f"r{i}", MEMBERS[i % 4]) for i in range(24))
POLICY_KINDS = (
    ("s3", "Bucket"),
    ("kms", "Key"),
    ("sqs", "Queue"),
    ("sns", "Topic"),
    ("organizations", "Unit"),
)
EDGE_CASE_KINDS = (
    (None, "Role"),
    ("iam", None),
    ("S3", "Bucket"),
    ("ec2", "Instance"),
    ("organizations", None),
)
EDGE_CASE_URIS = (
    "*",
    "",
    "#no-arn",
    "arn:aws",
    'arn:aws:s3:::<b>"a,b"&\'+</b>',
    "arn:aws:s3:::line\nbreak\r\nand\rreturn",
    "arn:aws:s3:::back\\slash\\",
    "arn:aws:s3::: padded ",
    "arn:aws:s3:::Z",
    "arn:aws:s3:::～",
    "arn:aws:s3:::\U0001f600",
    "arn:aws:s3:::100%s_" + "long/" * 400,
)
MALFORMED_DOCUMENTS = (
    "",
    " ",
    "null",
    "7",
    '"{}"',
    '{"Statement":[',
    "{} x",
    "{}{}",
    "[]]",
    "[],0]",
    "{'Statement':[]}",
)
CONDITION_KEYS = (
    "aws:SourceAccount",
    "AWS:SOURCEACCOUNT",
    "aws:SourceArn",
    "aws:PrincipalArn",
    "kms:CallerAccount",
    "aws:SourceOwner",
    "aws:principalaccount",
    "aws:PrincipalOrgID",
    "sts:ExternalId",
    "idp.example:aud",
    "idp.example:sub",
)


class _DocumentGenerator:
    """Generates random policies and share lists in varied JSON shapes, both valid and malformed."""

    def __init__(self, rng: Random) -> None:
        self.random = rng

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def one_or_many(self, factory) -> object:
        return self.pick(
            factory(), [factory() for _ in range(self.random.randrange(4))]
        )

    def some(self, mapping: dict, probability: float) -> dict:
        return {
            key: value
            for key, value in mapping.items()
            if self.random.random() < probability
        }

    def junk(self) -> object:
        return self.pick(
            None, True, 900, {}, [], {"AWS": "*"}, [["*"]], "{}", "[1]", ""
        )

    def identifier(self) -> object:
        account = self.pick(*ACCOUNTS)
        edge_case = self.pick(
            self.junk(),
            root("*"),
            "arn:aws:s3:::b",
            "arn:x",
            "o-1",
            "900\n",
            role_arn("gone", account),
        )
        return self.pick(
            account,
            account,
            root(account),
            root(account),
            self.pick(*ROLES),
            "*",
            edge_case,
            edge_case,
        )

    def condition(self) -> object:
        def generate_block() -> object:
            conditions = {
                key: self.one_or_many(self.identifier) for key in CONDITION_KEYS
            }
            return self.pick(
                self.some(conditions, 0.15),
                self.some(conditions, 0.15),
                {"aws:PrincipalOrgID": "o-1"},
                self.junk(),
            )

        blocks = {
            operator: generate_block()
            for operator in ("StringEquals", "ArnEquals", "StringLike", "stringequals")
        }
        return self.pick(self.some(blocks, 0.5), self.some(blocks, 0.5), self.junk())

    def principal(self) -> object:
        def pick_domain() -> object:
            return self.pick("a.example", "A.example", 1)

        accounts = {"AWS": self.one_or_many(self.identifier)}
        others = {
            kind: self.one_or_many(pick_domain)
            for kind in ("Service", "Federated", "aws")
        }
        return self.pick(
            accounts,
            accounts,
            accounts,
            accounts | others,
            others,
            "*",
            self.junk(),
            ["*"],
        )

    def statement(self) -> object:
        action = self.one_or_many(
            lambda: self.pick(
                "*", "s3:*", "s3:Get*", "s3:GetObject", "S3:GETOBJECT", "", None
            )
        )
        effect = self.pick(*["Allow"] * 9, "Deny", "Deny", "allow", ["Allow"])
        return {
            **self.some(
                {"Sid": self.pick("One", "", 1, None), "Condition": self.condition()},
                0.5,
            ),
            **self.some({"Action": action, "Effect": effect}, 0.9),
            "Principal": self.principal(),
        }

    def policy(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(
                None, "{}", "[]", '{"Statement":null}', *MALFORMED_DOCUMENTS
            )
        statements = self.one_or_many(
            lambda: self.statement() if self.random.random() < 0.9 else self.junk()
        )
        text = json.dumps(
            {"Version": "1", "Statement": statements}, indent=self.pick(None, 1)
        )
        with_duplicate_keys = text.replace(
            '"Effect"', '"Principal": "*", "Effect": "Deny", "Effect"'
        )
        return self.pick(
            text,
            text,
            f" {text}\n",
            text.replace("Allow", "\\u0041llow"),
            with_duplicate_keys,
        )

    def share_list(self, service: str) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(
                None,
                "{}",
                '[{"Group":"all","Group":null,"UserId":"900"}]',
                *MALFORMED_DOCUMENTS,
            )

        def pick_grantee() -> object:
            return self.pick(*ACCOUNTS, "all", "ALL", "*", self.junk(), self.junk())

        def pick_permission() -> object:
            user = {"UserId": pick_grantee()}
            return self.pick(
                user,
                user,
                {"Group": pick_grantee(), **user},
                {"userId": "1"},
                pick_grantee(),
            )

        return json.dumps(
            [
                (pick_permission if service == "ec2" else pick_grantee)()
                for _ in range(self.pick(0, 1, 1, 2, 3, 14))
            ]
        )


def build_edge_case_estate(seed: int) -> Estate:
    rng = Random(seed)
    estate = Estate(MEMBERS)
    generator = _DocumentGenerator(rng)
    estate.rows[schemas.MEMBERS] += [("201", "SUSPENDED"), ("555", None)]
    _add_imports(estate, rng)
    _add_resources(estate, generator)
    _add_role_cycles(estate, generator)
    _add_records(estate, generator)
    for uri in rng.choices([row[1] for row in estate.rows[schemas.RESOURCES]], k=120):
        verdict = rng.choice(("intended", "unintended", "unsure", None))
        estate.review(uri, at(days=rng.choice((0, 1, 31))), verdict)
    _add_bucket_sources(estate, generator)
    return estate


def _add_imports(estate: Estate, rng: Random) -> None:
    estate.import_job(None, root("900"))
    estate.import_job(at(days=1), root("900"), provider=99)
    estate.import_job(at(days=0), root("201"), provider=3)
    for _ in range(30):
        ended_at = rng.choice(
            (None, at(hours=-168), at(hours=-168, microseconds=-1), at(days=-30))
        )
        principal = rng.choice((*map(root, ACCOUNTS), "arn:short", None, 7))
        estate.import_job(ended_at, principal, provider=rng.choice((1, 2, 3, 99)))


def _add_resources(estate: Estate, generator: _DocumentGenerator) -> None:
    rng, pick = generator.random, generator.pick
    uris = [
        *EDGE_CASE_URIS,
        *(
            f"arn:aws:x:{pick('', 'eu-1')}:{pick(*ACCOUNTS)}:thing:{i}"
            for i in range(90)
        ),
    ]
    for uri in [*uris, *rng.sample(uris, 15), *ROLES[:3]]:
        tags = generator.some(
            {
                pick("team", "Team"): pick("Blue", " blue ", "ÉQUIPE", "  ", 7, None),
                "TEAM": "red",
                "env": pick("prod", "Prod ", "dev"),
                "data-class": pick("restricted", "open"),
            },
            0.5,
        )
        policies = [generator.policy() for _ in range(pick(0, 1, 1, 2, 3))]
        if uri in EDGE_CASE_URIS or rng.random() < 0.2:
            policies.append(policy(allow(pick(*ROLES))))
        kind = pick(
            *POLICY_KINDS,
            *POLICY_KINDS,
            *EDGE_CASE_KINDS,
            ("iam", "Role"),
            ("iam", "Role"),
        )
        estate.resource(
            uri,
            *policies,
            kind=kind,
            account=pick(*MEMBERS, OWNER, OWNER, "900", None),
            tags=tags,
        )
    for i, kind in enumerate(POLICY_KINDS * 2):
        estate.resource(
            f"arn:aws:x::555:swept/{i}",
            policy(allow("666", "667")),
            kind=kind,
            account="555",
        )

    skewed_resource_id = estate.rows[schemas.RESOURCES][20][0]
    for resource_id in [skewed_resource_id] * 120 + [-1, -1, 2**63 - 1]:
        estate.attribute(resource_id, "Metadata", "Policy", generator.policy())
    for kind, name in (
        ("Tag", "Policy"),
        ("metadata", "Policy"),
        ("Metadata", "Policy "),
        (None, None),
    ):
        estate.attribute(
            estate.rows[schemas.RESOURCES][21][0], kind, name, policy(allow("*"))
        )
    for kind in SHARE_KINDS:
        for uri in rng.choices(
            [*uris[::9], *(f"arn:aws:y:eu-1:{account}:copy" for account in ACCOUNTS)],
            k=30,
        ):
            estate.share(kind, uri, generator.share_list(kind.service))


def _add_role_cycles(estate: Estate, generator: _DocumentGenerator) -> None:
    """Add three five-role trust cycles, each with a three-role chain, plus random edges and an external entry point."""
    for i, uri in enumerate(ROLES):
        trusted = [ROLES[i - 1 if i % 8 else i + 4]]
        trusted += generator.random.sample(
            [*ROLES, "900", "901"], generator.pick(0, 0, 0, 1)
        )
        trusted += ["900", "902"] if i == 2 else []
        tags = {"env": generator.pick("prod", "dev", "")}
        estate.resource(
            uri,
            policy(allow(*trusted)),
            kind=("iam", "Role"),
            account=uri.split(":")[4],
            tags=tags,
        )


def _add_bucket_sources(estate: Estate, generator: _DocumentGenerator) -> None:
    """Add SNS topics with service-principal policies whose source ARNs are known, unknown or wildcard buckets."""
    pick = generator.pick

    def pick_bucket_arn() -> str:
        return "arn:aws:s3:::" + pick("Z", "Z/key", "z", "gone", "gone/*", "go*", "")

    for i in range(30):
        source_account = generator.some(
            {"aws:SourceAccount": pick(OWNER, "*", [])}, 0.4
        )
        conditions = {
            pick("ArnLike", "ArnEquals", "ArnNotLike"): {
                "aws:SourceArn": generator.one_or_many(pick_bucket_arn),
                **source_account,
            }
        }
        statement = pick(allow, allow, deny)(
            Principal={"Service": "a.example"}, Condition=conditions
        )
        estate.resource(
            f"arn:aws:sns::100:events/{i}",
            policy(statement, statement),
            kind=("sns", "Topic"),
        )


def _add_records(estate: Estate, generator: _DocumentGenerator) -> None:
    rng, pick = generator.random, generator.pick
    known_uris = [row[1] for row in estate.rows[schemas.RESOURCES]] + [
        row[0] for row in estate.rows[SHARE_KINDS[0].table]
    ]
    uris = [
        *rng.sample(known_uris, 50),
        *(f"arn:aws:x::100:new/{i}" for i in range(10)),
    ]
    kinds = (
        *POLICY_KINDS,
        *((kind.service, kind.provider_type) for kind in SHARE_KINDS),
    )
    for _ in range(900):
        kind = pick(*kinds * 3, pick(*EDGE_CASE_KINDS))
        observed_at = at(
            days=pick(27, 30, 31, 31, 35),
            minutes=pick(0, 0, 5, 30, 60, 61, 700),
            microseconds=pick(0, 0, 1),
        )
        record = estate.record(
            pick(uris[0], pick(*uris), pick(*uris, None)),
            pick(*[observed_at] * 30, None),
            (
                generator.share_list(kind[0])
                if kind[0] in ("ec2", "rds")
                else generator.policy()
            ),
            outcome=pick(
                *["present"] * 20, "deleted", "deleted", "denied", "PRESENT", None
            ),
            kind=kind,
            account=pick(OWNER, OWNER, "200", "900"),
            received=observed_at + timedelta(hours=pick(0, 0, -1, 24, 24.001, 200)),
        )
        if rng.random() < 0.1:
            estate.rows[schemas.CRAWL_RECORDS].append(record)
    for i, kind in enumerate(POLICY_KINDS * 3):
        observed_at = at(days=33, minutes=5 * i)
        estate.record(
            f"arn:aws:x::100:burst/{i % 9}",
            observed_at,
            policy(allow("668")),
            kind=kind,
        )
    rng.shuffle(estate.rows[schemas.CRAWL_RECORDS])
