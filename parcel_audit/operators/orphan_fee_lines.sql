-- Fee lines whose (tracking id, invoice number) matches no invoice line, in plain SQL (DuckDB dialect).
WITH lines AS (
    SELECT upper(replace(tracking_id, ' ', '')) AS tracking_id, upper(trim(carrier_invoice_id)) AS invoice_number
    FROM edi_invoices WHERE tracking_id IS NOT NULL
    UNION ALL
    SELECT upper(replace(tracking_id, ' ', '')), upper(trim(invoice_number))
    FROM portal_invoices WHERE tracking_id IS NOT NULL
),
fees AS (
    SELECT trim(accessorial_charge_id) AS accessorial_charge_id, upper(replace(tracking_id, ' ', '')) AS tracking_id,
        upper(trim(invoice_number)) AS invoice_number, upper(trim(accessorial_code)) AS accessorial_code,
        accessorial_amount AS accessorial_amount_usd
    FROM accessorial_charges WHERE tracking_id IS NOT NULL
)
SELECT f.* FROM fees f
WHERE NOT EXISTS (
    SELECT 1 FROM lines l WHERE l.tracking_id = f.tracking_id AND l.invoice_number = f.invoice_number
)
