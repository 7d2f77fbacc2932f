"""The catalog's collections, staging tables, dimensions and bridges as plain specs.

One configuration describes the whole warehouse: which landing files feed
which staging table, which staging table feeds which dimension, and how each
bridge is shredded out of a document.  The operators read these specs, so a
new collection is a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Landing-file routing: a case-sensitive match of the whole path, first match
# wins.  The family pattern comes before the entity one so that
# ``entity-family.json`` never feeds the entity stage.
ROUTES: tuple[tuple[str, str], ...] = (
    (".*entity-family[.]json", "stg_family"),
    (".*entity[.]json", "stg_entity"),
    (".*category[.]json", "stg_category"),
    (".*tag[.]json", "stg_tag"),
    (".*metric[.]json", "stg_metric"),
    (".*cohort[.]json", "stg_cohort"),
)

STAGES: tuple[str, ...] = tuple(stage for _, stage in ROUTES)

# Staging table -> id-name dimension it loads.  The family stage feeds none.
STAGE_DIMENSION: dict[str, str] = {
    "stg_entity": "entity",
    "stg_tag": "tag",
    "stg_category": "category",
    "stg_metric": "metric",
    "stg_cohort": "cohort",
}

@dataclass(frozen=True)
class BridgeSpec:
    """How one bridge table is shredded out of the documents of one stage.

    ``parent`` fields are read from the document, ``element`` fields from each
    element of the array at ``array``; all of them are required integers.
    """

    table: str
    stage: str
    array: str
    parent: tuple[tuple[str, str], ...]
    element: tuple[tuple[str, str], ...]
    other_key: str

    @property
    def columns(self) -> tuple[str, ...]:
        fields = dict(self.parent + self.element)
        order = ["entity_id", self.other_key] + [c for c in fields if c not in ("entity_id", self.other_key)]
        return tuple(order)


BRIDGES: dict[str, BridgeSpec] = {
    "entity_tag": BridgeSpec(
        table="entity_tag",
        stage="stg_tag",
        array="$.learned_by",
        parent=(("tag_id", "$.id"),),
        element=(("entity_id", "$.id"),),
        other_key="tag_id",
    ),
    "entity_category": BridgeSpec(
        table="entity_category",
        stage="stg_category",
        array="$.members",
        parent=(("category_id", "$.id"),),
        element=(("entity_id", "$.entity.id"),),
        other_key="category_id",
    ),
    "entity_metric": BridgeSpec(
        table="entity_metric",
        stage="stg_entity",
        array="$.stats",
        parent=(("entity_id", "$.id"),),
        element=(("metric_id", "$.metric.id"), ("amount", "$.amount")),
        other_key="metric_id",
    ),
    "entity_cohort": BridgeSpec(
        table="entity_cohort",
        stage="stg_family",
        array="$.varieties",
        parent=(("cohort_id", "$.cohort.id"),),
        element=(("entity_id", "$.entity.id"),),
        other_key="cohort_id",
    ),
}

# Bridge -> the dimension its second key points into.
BRIDGE_DIMENSION: dict[str, str] = {
    "entity_tag": "tag",
    "entity_category": "category",
    "entity_cohort": "cohort",
    "entity_metric": "metric",
}


@dataclass(frozen=True)
class SlimSpec:
    """The paths a collection keeps when its detail documents are slimmed.

    ``detail_schema`` is the pruned schema of the detail document: only the
    kept paths, with their nesting and arrays.  Reading the body with it is
    the projection; every ``url`` leaf is then replaced by an ``id`` leaf.
    """

    collection: str
    detail_schema: str


SLIM_SPECS: dict[str, SlimSpec] = {
    "entity": SlimSpec(
        "entity",
        "id BIGINT, name STRING, stats ARRAY<STRUCT<amount: BIGINT, metric: STRUCT<url: STRING>>>",
    ),
    "tag": SlimSpec("tag", "id BIGINT, name STRING, learned_by ARRAY<STRUCT<url: STRING>>"),
    "category": SlimSpec(
        "category", "id BIGINT, name STRING, members ARRAY<STRUCT<entity: STRUCT<url: STRING>>>"
    ),
    "entity-family": SlimSpec(
        "entity-family",
        "id BIGINT, name STRING, cohort STRUCT<url: STRING>, "
        "varieties ARRAY<STRUCT<entity: STRUCT<url: STRING>>>",
    ),
    "metric": SlimSpec("metric", "id BIGINT, name STRING"),
    "cohort": SlimSpec("cohort", "id BIGINT, name STRING"),
}
