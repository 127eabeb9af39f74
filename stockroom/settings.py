"""Business vocabulary shared by every job.

The values below are the literal texts the ERP writes; the reports only
match when they are used exactly as typed here.  Pass a modified
``Vocabulary`` to a job to adapt it to another installation.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    # Order statuses that count as a sale, and the one that counts as a return.
    sale_statuses: tuple[str, ...] = ("VENDA SEPD", "PEDIDO DE VENDA", "VDA HOMOLOG")
    return_status: str = "TROCA_MERC"
    # Status whose surcharge the period matrix books as the surcharge of returns.
    return_surcharge_status: str = "PEDIDO DE VENDA"
    # Sale status whose items are counted from shipped_qty instead of item_count.
    shipped_qty_status: str = "VENDA SEPD"
    # Till document that puts a sale on the customer's account.
    credit_document: str = "VENDA"
    # Seller label for orders without a seller.
    default_seller: str = "Sem Vendedor"
    # Suffix of the placeholder variant of products without size/colour grid.
    placeholder_suffix: str = "_UNICO"
    # Ledger history markers (matched on the upper-cased history, accents kept).
    stocktake_marker: str = "BALAN"
    product_inclusion_markers: tuple[str, ...] = ("INCLUSÃO DE PRODUTO", "INCLUSAO DE PRODUTO")
    variant_inclusion_markers: tuple[str, ...] = ("INCLUSÃO DE GRADE", "INCLUSAO DE GRADE")
    pos_sale_marker: str = "VENDA PDV"
    pickup_marker: str = "RETIRADA"
    return_marker: str = "DEVOLUÇÃO"
    cancel_marker: str = "CANC"
    # Movement types written by the outflow job.
    sale_type: str = "VENDA"
    return_type: str = "DEVOLUCAO"
    # Portuguese weekday names, Monday first.
    weekdays: tuple[str, ...] = (
        "Segunda-feira",
        "Terça-feira",
        "Quarta-feira",
        "Quinta-feira",
        "Sexta-feira",
        "Sábado",
        "Domingo",
    )


DEFAULT = Vocabulary()
