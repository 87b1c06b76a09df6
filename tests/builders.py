"""Small tables built by the tests; every value is made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from basketlake import schemas

SOURCE_COLUMNS = schemas.VENTAS_COLUMNS


def sale_line(invoice, line, customer, product, quantity=1.0, net=10.0, revenue=10.0,
              day=date(2026, 1, 1), ts=datetime(2026, 1, 1, 10, 0), recipient="D1",
              ingested=datetime(2026, 1, 2, 2, 0), run="run-1"):
    values = dict.fromkeys(schemas.BRONZE_VENTAS_COLUMNS)
    values.update(
        nu_factura=invoice, nu_item_factura=line, fc_movimiento=day, ts_movimiento=ts,
        cd_solicitante=customer, cd_destinatario_mercancia=recipient, cd_numero_material=product,
        ct_facturada_signo=quantity, vr_neto_factura_posicion_signo=net,
        vr_venta_soles_sin_flete=revenue, _ingested_at=ingested, _pipeline_run_id=run,
        _source_system="postgresql", _source_table="source.ventas", _extract_type="full",
    )
    return tuple(values[c] for c in schemas.BRONZE_VENTAS_COLUMNS)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.layout("bronze", "ventas"))


def sale_fact(spark, rows):
    """Typed, classified lines for Gold operators."""
    from basketlake.operators import conform

    return conform.classify_movements(conform.normalize_sales_types(lines_frame(spark, rows)))
