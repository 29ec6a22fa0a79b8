"""Issue documents that can leave the team: recorded people become pseudonyms.

A pseudonym is a salted hash of the user's key, so one person is the same
everywhere, and another salt gives other pseudonyms. People are replaced where
the tracker records them; free text is not searched for names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issue_mart.operators.relational import attach, collect_sorted
from issue_mart.plans.documents import COLLECTIONS, DOCUMENT_COLUMNS, child_elements, issue_scalars, project_filter, require_key

#: The type of the custom fields whose values are user keys.
USER_FIELD = "fieldtype:userpicker"
#: Built-in fields whose recorded changes hold user keys.
USER_CHANGES = ("assignee", "reporter")


def pseudonym(key: Column, salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), key), 256)


def pseudonymised_documents(tables: Mapping[str, DataFrame], project_key: str | None, salt: str) -> DataFrame:
    """``issue_documents`` with every recorded person replaced.

    Names of known users, the values of user fields and the changes of both
    become pseudonyms of the user keys; the names that changes keep beside the
    keys are removed. Arrays are sorted afterwards, so their order does
    not give the names away.
    """
    key = require_key(project_key)
    fields = tables["customfield"]
    holds_user = F.coalesce(F.col("customfieldtypekey") == USER_FIELD, F.lit(False))
    changed = {
        **tables,
        # Documents show a user's name, so the names are replaced where they are looked up.
        "app_user": tables["app_user"].withColumn("lower_user_name", pseudonym(F.col("user_key"), salt)),
        # The field's name carries its kind along to the values.
        "customfield": fields.withColumn("cfname", F.struct("cfname", holds_user.alias("user"))),
    }
    elements = child_elements(changed, project_filter(tables, key))
    value = F.when(F.col("field.user"), pseudonym(F.col("value"), salt)).otherwise(F.col("value"))
    elements["custom_fields"] = elements["custom_fields"].select("id", F.col("field.cfname").alias("field"), "option", value.alias("value"))
    user_fields = fields.where(holds_user).select(F.col("cfname").alias("user_field")).distinct()
    log = elements["changelog"].join(user_fields, F.col("field") == F.col("user_field"), "left")
    person = F.col("user_field").isNotNull() | F.coalesce(F.col("field").isin(*USER_CHANGES), F.lit(False))
    for column in ("oldvalue", "newvalue"):
        log = log.withColumn(column, F.when(person, pseudonym(F.col(column), salt)).otherwise(F.col(column)))
    for column in ("oldstring", "newstring"):
        log = log.withColumn(column, F.when(~person, F.col(column)))
    elements["changelog"] = log.drop("user_field")
    arrays = [collect_sorted(elements[c], "id", names, c, scalar=c == "etiquettes") for c, names in COLLECTIONS.items()]
    return attach(issue_scalars(changed, key), "id", arrays).select(*DOCUMENT_COLUMNS)
