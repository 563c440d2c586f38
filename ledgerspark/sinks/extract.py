"""Denormalized CSV extract of the full ledger, for use in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.frames import lookup_join
from ledgerspark.tables import MONEY, TENANT, Table

EXTRACT = Table(
    "ledger_extract",
    {
        TENANT: "string",
        "parcela_id": "string",
        "empresa": "string",
        "tipo": "string",
        "data_vencimento": "date",
        "data_pagamento": "date",
        "valor_previsto": MONEY,
        "valor_pago": MONEY,
        "status": "string",
        "categoria": "string",
        "tipo_categoria": "string",
        "centro_custo": "string",
        "conta": "string",
        "pessoa_nome": "string",
        "descricao": "string",
    },
    key=(TENANT, "parcela_id"),
)

# Spreadsheets hold about a million rows, and a multiline CSV file cannot be split across tasks.
ROWS_PER_FILE = 1_000_000

# Every field is quoted and quotes are doubled, as in RFC 4180; no other character is special.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def ledger_extract(
    installments: DataFrame,
    registry: DataFrame,
    categories: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Enrich every installment with its tenant, category, cost center and account names."""
    dimensions = {
        "categoria_id": categories.selectExpr(
            TENANT, "categoria_id", "nome AS categoria", "tipo AS tipo_categoria"
        ),
        "centro_custo_id": cost_centers.selectExpr(
            TENANT, "centro_id AS centro_custo_id", "nome AS centro_custo"
        ),
        "conta_id": accounts.selectExpr(TENANT, "conta_id", "nome AS conta"),
    }
    enriched_df = lookup_join(
        installments,
        registry.selectExpr(f"id AS {TENANT}", "nome AS empresa"),
        [TENANT],
    )
    for join_key, dimension_df in dimensions.items():
        enriched_df = lookup_join(enriched_df, dimension_df, [TENANT, join_key])
    return EXTRACT.conform(enriched_df)


def write_extract(extract: DataFrame, output_dir: str) -> None:
    """Write the extract to a new directory as UTF-8 CSV files, each with a header."""
    extract.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        output_dir
    )


def read_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read an extract. CSV cannot represent null, so empty non-key strings are read as null."""
    reader = spark.read.schema(EXTRACT.ddl).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    string_columns = [
        name for name, dtype in EXTRACT.columns.items() if dtype == "string"
    ]
    df = reader.csv(input_dir).withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )
    return df.fillna("", list(EXTRACT.key))
