"""Read the tenant's paginated lists of sites and users.

Each page is stored at ``reference/<entity>/pulled=<time>/page-0000.json`` as one JSON object with an
array of items. Every pull is a full snapshot of the list, so only the latest is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from lakepipe.functions import paths
from lakepipe.functions.text import first_non_empty
from lakepipe.sources.records import build_parse_schema, typed_fields, with_record
from lakepipe.sources.rejects import is_rejected, build_reject_column

PAGES_FOLDER = "reference"


@dataclass(frozen=True)
class PagedList:
    """Definition of a paginated list: the key of its items array and its candidate ID fields, in priority order.

    Its ``table`` has one row per item or, if ``per_site_role`` is set, per item and site role.
    """

    name: str
    items_key: str
    id_keys: tuple[str, str]
    table: str
    per_site_role: bool = False


SITES = PagedList(
    "tenant_sites", "sites", ("siteUUID", "siteLuid"), table="tenant_sites"
)
USERS = PagedList(
    "tenant_users",
    "users",
    ("userId", "userLuid"),
    table="tenant_users",
    per_site_role=True,
)
LISTS = {entity.name: entity for entity in (SITES, USERS)}

_SITE_ROLES_TYPE = ArrayType(
    build_parse_schema(
        dict.fromkeys(("siteId", "siteLuid", "siteRole", "idpType"), "string")
    )
)


def filter_entity_pages(pages: DataFrame, entity: PagedList) -> DataFrame:
    """Return the entity's pages, with the pull ID in the ``pulled`` column."""
    entity_pages = pages.filter(
        paths.clean_path("path").startswith(f"{PAGES_FOLDER}/{entity.name}/")
    )
    return entity_pages.withColumn("pulled", extract_pull_id("path")).filter(
        F.col("pulled").isNotNull()
    )


def extract_pull_id(path: Column | str) -> Column:
    return paths.partition_value(path, "pulled")


def newest_pull(pages: DataFrame, entity: PagedList) -> DataFrame:
    """Return the pages of the entity's latest pull, including malformed ones."""
    entity_pages = filter_entity_pages(pages, entity)
    return entity_pages.filter(
        F.col("pulled") == entity_pages.select(F.max("pulled")).scalar()
    )


def with_items(
    pages: DataFrame, entity: PagedList, item_schema: StructType | MapType
) -> DataFrame:
    """Replace ``body`` with ``is_readable`` and ``items``, the page's array of objects parsed with ``item_schema``."""
    parsed = with_record(
        pages, StructType().add(entity.items_key, VariantType()), text="body"
    )
    items = F.array_compact(
        F.col("record")[entity.items_key].try_cast(ArrayType(item_schema))
    )
    return parsed.withColumns(
        {"is_readable": F.col("record").isNotNull(), "items": items}
    ).drop("body", "record")


def explode_items(pages: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Explode :func:`with_items` output to one row per ``item``, optionally with a reject row per malformed page."""
    reject_columns = (
        [
            build_reject_column(
                ~F.col("is_readable"), F.lit("the page is not one JSON object")
            )
        ]
        if with_rejects
        else []
    )
    # An inner explode would add a size filter that converts every page a second time.
    items = pages.select(F.explode_outer("items").alias("item"), *reject_columns)
    return items.filter(F.col("item").isNotNull() | is_rejected(items))


def item_id(entity: PagedList, item: Column) -> Column:
    return first_non_empty(*(item[key].try_cast("string") for key in entity.id_keys))


def read_items(pages: DataFrame, entity: PagedList, /, **fields: str) -> DataFrame:
    """Return the latest pull's items with ``item_id`` ('' if missing) and the given fields as typed columns."""
    item_schema = build_parse_schema(dict.fromkeys(entity.id_keys, "string") | fields)
    items = explode_items(with_items(newest_pull(pages, entity), entity, item_schema))
    item = F.col("item")
    return items.withColumns(
        {"item_id": item_id(entity, item)} | typed_fields(item, fields)
    ).drop("item")


def build_user_schema(**fields: str) -> StructType:
    """Build the user item schema that :func:`explode_memberships` expects."""
    base_schema = build_parse_schema(dict.fromkeys(USERS.id_keys, "string") | fields)
    return StructType([*base_schema, StructField("siteRoles", _SITE_ROLES_TYPE)])


def explode_memberships(users: DataFrame, **fields: str) -> DataFrame:
    """Return one row per user item and site role. A user with no roles gets one row with a null ``siteLuid``."""
    item, role = F.col("item"), F.col("role")
    flattened_users = users.withColumns(
        {"userLuid": item_id(USERS, item)} | typed_fields(item, fields)
    )
    return flattened_users.withColumn(
        "role", F.explode_outer(F.array_compact(item["siteRoles"]))
    ).select(
        "userLuid",
        *fields,
        F.when(
            role.isNotNull(), first_non_empty(role["siteId"], role["siteLuid"])
        ).alias("siteLuid"),
        "role.siteRole",
        "role.idpType",
        *users.drop("item").columns,
    )


def read_memberships(pages: DataFrame, **fields: str) -> DataFrame:
    """Apply :func:`explode_memberships` to the latest pull of the user list."""
    users = explode_items(
        with_items(newest_pull(pages, USERS), USERS, build_user_schema(**fields))
    )
    return explode_memberships(users, **fields)
