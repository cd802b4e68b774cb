"""Domain model for the audit: access classes, relations, share kinds and supported resources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

ANYONE = "*"
UNKNOWN = "unknown"
TOTAL = "ALL"


class Access:
    """The exposure level of a resource. A class's index in `BY_SEVERITY` is its severity rank."""

    PUBLIC = "Public"
    EXTERNAL = "External Accounts"
    IN_ORG = "In-Org Accounts"
    PRIVATE = "Private"
    NONE = "None"

    BY_SEVERITY = (PUBLIC, EXTERNAL, IN_ORG, PRIVATE, NONE)
    EXPOSED = (PUBLIC, EXTERNAL)


class Relation:
    """The relationship between a grantee and the account that owns the resource."""

    PUBLIC = "public"
    OWNER = "owner"
    IN_ORG = "in_org"
    EXTERNAL = "external"

    ALL = (PUBLIC, OWNER, IN_ORG, EXTERNAL)
    OUTSIDE = (PUBLIC, EXTERNAL)
    CROSS_ACCOUNT = (IN_ORG, EXTERNAL)


class Outcome:
    """The result of reading a resource during a crawl."""

    PRESENT = "present"
    DELETED = "deleted"
    DENIED = "denied"

    READ = (PRESENT, DELETED)


@dataclass(frozen=True)
class ShareKind:
    """A resource type that is shared through a list of grantees rather than a policy."""

    table: str
    column: str
    service: str
    provider_type: str


EC2_SNAPSHOTS = ShareKind(
    "aws_ec2_snapshot", "createvolumepermissions", "ec2", "Snapshot"
)
EC2_IMAGES = ShareKind("aws_ec2_image", "launchpermissions", "ec2", "Image")
RDS_SNAPSHOTS = ShareKind("aws_rds_dbsnapshot", "restore", "rds", "DBSnapshot")
RDS_CLUSTER_SNAPSHOTS = ShareKind(
    "aws_rds_dbclustersnapshot", "restore", "rds", "DBClusterSnapshot"
)

# Findings with the same class and ARN are reported in this order, after the policy findings.
SHARE_KINDS = (EC2_SNAPSHOTS, EC2_IMAGES, RDS_SNAPSHOTS, RDS_CLUSTER_SNAPSHOTS)
SHARE_SERVICES = ("ec2", "rds")

Catalog = Mapping[str, Sequence[str] | None]

# The services and resource types that the audit supports. None means all types.
SUPPORTED_RESOURCES: Catalog = {
    "acm-pca": ("CertificateAuthority",),
    "apigateway": ("RestApi",),
    "ec2": ("Image", "Snapshot"),
    "ecr": ("Repository",),
    "efs": ("FileSystem",),
    "es": ("Domain",),
    "glacier": ("Vault",),
    "iam": ("Role",),
    "kms": ("Key",),
    "lambda": ("Alias", "Function", "LayerVersion"),
    "logs": ("LogGroup", "ResourcePolicies"),
    "organizations": None,
    "rds": ("DBSnapshot", "DBClusterSnapshot"),
    "s3": ("Bucket",),
    "secretsmanager": ("Secret",),
    "ses": ("Identity",),
    "sns": ("Topic",),
    "sqs": ("Queue",),
}
