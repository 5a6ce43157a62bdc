"""Settings that let the readers and writers use an S3-compatible object store."""

from __future__ import annotations

import os


def object_store_options(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    *,
    access_key_env: str = "AWS_ACCESS_KEY_ID",
    secret_key_env: str = "AWS_SECRET_ACCESS_KEY",
    path_style: bool = False,
    ssl: bool = True,
) -> dict[str, str]:
    """Session settings for ``s3a://`` paths: TLS, addressing style and credentials.

    Credentials not passed explicitly come from the named environment
    variables. Pass the result to ``SparkSession.builder.config`` entry by entry.
    """
    options = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if endpoint:
        options["spark.hadoop.fs.s3a.endpoint"] = endpoint
    access = access_key if access_key is not None else os.environ.get(access_key_env)
    secret = secret_key if secret_key is not None else os.environ.get(secret_key_env)
    if access:
        options["spark.hadoop.fs.s3a.access.key"] = access
    if secret:
        options["spark.hadoop.fs.s3a.secret.key"] = secret
    return options
