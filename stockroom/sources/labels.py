"""Export headers of the reports, as the back office reads them.

The values are the column titles of the exported sheets (Portuguese, with
dots, spaces and currency signs), in report order.  They are applied only
when a report is exported; the DataFrames keep snake_case names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stock report headers, in report order.
STOCK_LABELS = {
    "store": "LOJA",
    "product_code": "CODIGO_PRODUTO",
    "variant_code": "COD_GRADE",
    "description": "DESCRICAO",
    "unit": "UNIDADE",
    "group_name": "GRUPO",
    "subgroup_name": "SUBGRUPO",
    "brand_name": "MARCA",
    "cost": "PRECO_CUST",
    "price": "PRECO_VEND",
    "balance": "SALDO_GRADE",
    "cost_value": "Custo($)_Grade",
    "retail_value": "Venda($)_Grade",
    "color": "COD_GRADE_COR",
    "size": "COD_GRADE_TAMANHO",
    "last_user": "ULTIMA_MOVIMENTACAO_USUARIO",
    "last_date": "ULTIMA_MOVIMENTACAO_DATA",
    "last_time": "ULTIMA_MOVIMENTACAO_HORA",
}

# Outflow table headers, in report order.
OUTFLOW_LABELS = {
    "store": "LOJA",
    "movement_date": "DATA_MOVIMENTO",
    "movement_time": "HORA_MOVIMENTO",
    "user_name": "NOME_USUARIO",
    "product_code": "CODIGO_PRODUTO",
    "variant_code": "COD_GRADE",
    "description": "DESCRICAO",
    "color": "COR",
    "size": "TAMANHO",
    "unit": "UNIDADE",
    "group_name": "GRUPO",
    "subgroup_name": "SUBGRUPO",
    "brand_name": "MARCA",
    "qty": "QTD_SAIDA",
    "cost": "PRECO_CUSTO",
    "price": "PRECO_VENDA",
    "markup": "MKP",
    "revenue": "FATURAMENTO",
    "total_cost": "CUSTO_TOTAL",
    "gross_profit": "LUCRO_BRUTO",
    "margin": "MARGEM_BRUTA",
    "movement_type": "TIPO_MOV",
}

# Daily sales detail headers, in report order.
DAILY_DETAIL_LABELS = {
    "day": "Data",
    "weekday": "Dia da Semana",
    "net": "Total Líquido (A)",
    "items": "Qtde. Produtos (B)",
    "orders": "Qtde. Pedidos (C)",
    "avg_item": "Vl. Médio Produto (D)",
    "avg_order": "Vl. Médio Pedido (E)",
    "discount": "Desconto",
    "surcharge": "Acréscimo",
    "gross": "Tot. Bruto",
    "returns": "Devoluções Venda",
    "credit": "Crédito Cliente",
}

# Weekday summary headers: those of the daily detail.
WEEKDAY_LABELS = {column: title for column, title in DAILY_DETAIL_LABELS.items() if column != "day"}

# Product valuation headers, in report order.
VALUATION_LABELS = {
    "product_id": "CODIGO",
    "product_code": "REFERENCIA",
    "name": "NOME",
    "unit": "UNIDADE",
    "qty": "QUANTIDADE_PRODUTO",
    "cost": "PRECO_CUSTO",
    "price": "PRECO_VAREJO",
    "stock_value": "Tot. Custo",
    "retail_value": "Tot. Varejo",
    "registered_on": "DATA_CADASTRO",
    "status": "STATUS",
    "level": "NIVEL",
}

# Seller ranking headers.
SELLER_LABELS = {"seller": "Vendedor", "net_sales": "Venda Líquida"}


def select_labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select, order and rename columns by ``labels``; columns the frame lacks are skipped."""
    present = [c for c in labels if c in df.columns]
    return df.select(*[F.col(c).alias(labels[c]) for c in present])
