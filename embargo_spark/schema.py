"""Column names and Spark schemas of the notice data contract.

The Spanish column names are the contract with the banks' extracts and with
the stored result tables, so they are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 notice columns, in extract order.
NOTICE_COLUMNS = [
    "id", "ciudad", "entidad_remitente", "correo", "direccion", "funcionario",
    "fecha_banco", "fecha_oficio", "referencia", "cuenta", "identificacion",
    "tipo_identificacion_tipo", "montoaembargar", "nombres", "expediente", "mes",
    "entidad_bancaria", "estado_embargo", "tipo_documento", "tipo_embargo",
    "estado_demandado", "es_cliente", "tipo_carta",
]

# Columns cleaned as categories: trimmed, upper-cased, null-like words blanked.
CATEGORY_COLUMNS = [
    "ciudad", "entidad_remitente", "mes", "entidad_bancaria", "estado_embargo",
    "tipo_documento", "tipo_embargo", "estado_demandado", "tipo_carta",
]

# Columns a report row must have; rows null in any of them are dropped.
REPORT_COLUMNS = [
    "ciudad", "entidad_remitente", "funcionario", "montoaembargar", "mes",
    "entidad_bancaria", "estado_embargo", "tipo_documento", "tipo_embargo",
    "es_cliente",
]

# Columns the model view fills with OTRO and collapses when rare.
MODEL_CATEGORY_COLUMNS = ["ciudad", "entidad_remitente", "tipo_embargo", "estado_embargo"]

# Position (0-based) of the address field, which absorbs surplus fields.
ADDRESS_POSITION = 4
NOTICE_WIDTH = len(NOTICE_COLUMNS)

AMOUNT_TYPE = T.DecimalType(20, 2)

_TYPES = {
    "fecha_banco": T.TimestampNTZType(),
    "fecha_oficio": T.TimestampNTZType(),
    "montoaembargar": AMOUNT_TYPE,
    "es_cliente": T.IntegerType(),
}

NOTICE_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in NOTICE_COLUMNS]
)

NOTICE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in NOTICE_SCHEMA.fields)

# The four banks that deliver extracts, in display order.
BANKS = ["FALABELLA", "COLPATRIA", "COOPCENTRAL", "SANTANDER"]

# The category that replaces missing and rare values in the model view.
OTHER = "OTRO"
