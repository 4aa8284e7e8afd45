"""Test identity clusters against a Python connected-components reference implementation."""

from collections import Counter

import pytest

from billstrata.audits.identity import (
    customer_identity_clusters,
    vehicle_identity_clusters,
)
from billstrata.rules.identifiers import INTERNAL_DESTINATIONS
from billstrata.sources.schemas import BRONZE, SILVER
from tests.brute_force import (
    connected_components,
    code,
    is_valid_identifier,
    is_valid_numeric_identifier,
    read_table_rows,
)
from tests.builders import (
    index_by,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    key,
    write_tables,
)


@pytest.fixture(params=["sample", "hand-written"])
def folder(request, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    bronze_rows = [
        make_bronze_row(1, no_do_motor="e1 "),
        make_bronze_row(2, no_do_motor="E1", chave_de_acesso=key(3)),
        make_bronze_row(3, chassis_serial_number=make_chassis_number(3).lower()),
        make_bronze_row(4, no_do_motor=key(1)),
        *(
            make_bronze_row(row_id, no_do_motor=" - ", chave_de_acesso=key(0))
            for row_id in (5, 6)
        ),
        make_bronze_row(
            7, chassis_serial_number="0" * 17, no_do_motor="E1", chave_de_acesso=key(4)
        ),
    ]
    # Synthetic tax IDs (CNPJs).
    parties = [
        ("a", "1" * 14, "B", "2" * 14),
        ("B ", "1" * 14, "CBYDBR08", "3" * 14),
        ("C", "3" * 14, "D", "0" * 14),
    ]
    parties += [("0D", "0" * 14, " ", "1" * 14), ("A", None, "E", " " + "2" * 14)]
    columns = (
        "sold_to_party_code",
        "sold_to_party_cnpj",
        "ship_to_party_code",
        "ship_to_party_cnpj",
    )
    silver_rows = [
        make_silver_row(row_id, **dict(zip(columns, row)))
        for row_id, row in enumerate(parties, start=1)
    ]
    return write_tables(tmp_path, {BRONZE: bronze_rows, SILVER: silver_rows})


def test_vehicle_clusters(spark, folder):
    edges = []
    for row in read_table_rows(
        folder, BRONZE, "chassis_serial_number", "no_do_motor", "chave_de_acesso"
    ):
        chassis, engine, access_key = map(code, row)
        if is_valid_identifier(chassis, 17):
            edges.append(
                (chassis, None if engine in (None, "-") else ("engine", engine))
            )
            edges.append(
                (
                    chassis,
                    access_key if is_valid_numeric_identifier(access_key, 44) else None,
                )
            )
    actual = index_by(
        vehicle_identity_clusters(spark, folder),
        "chassis",
        "cluster_chassis",
        "cluster_size",
    )
    assert actual == connected_components(edges)


def test_customer_clusters(spark, folder):
    sold_to_parties, ship_to_parties = (
        [
            tuple(map(code, row))
            for row in read_table_rows(
                folder, SILVER, f"{role}_party_code", f"{role}_party_cnpj"
            )
        ]
        for role in ("sold_to", "ship_to")
    )
    clusters = connected_components(
        (party, tax_id if is_valid_numeric_identifier(tax_id, 14) else None)
        for party, tax_id in sold_to_parties + ship_to_parties
        if party and party not in INTERNAL_DESTINATIONS
    )
    invoice_counts = Counter(
        clusters[party][0] for party, _ in sold_to_parties if party in clusters
    )
    columns = ("party_code", "customer_code", "code_count", "customer_invoices")
    actual = index_by(customer_identity_clusters(spark, folder), *columns)
    assert actual == {
        party: (customer, size, invoice_counts[customer])
        for party, (customer, size) in clusters.items()
    }
