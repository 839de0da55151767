"""Mappings from warehouse columns to JSON paths in the job board's API records."""

from hirelake.functions.json_values import Field

EMPLOYER_FIELDS = (
    Field("employer_outid", "id", "bigint"),
    Field("empl_name", "name"),
    Field("empl_url", "alternate_url"),
)

VACANCY_FIELDS = (
    Field("vac_outid", "id", "bigint"),
    Field("vac_name", "name"),
    Field("vac_url", "alternate_url"),
    Field("sal_from", "salary|from", "double"),
    Field("sal_to", "salary|to", "double"),
    Field("sal_currency", "salary|currency"),
    Field("sal_gross", "salary|gross", "boolean"),
    Field("area_name", "area|name"),
    Field("address", "address|raw"),
    Field("vac_requirements", "snippet|requirement"),
)
