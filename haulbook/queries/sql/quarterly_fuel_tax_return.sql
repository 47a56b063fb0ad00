-- uses: jurisdiction_facts
SELECT vehicle_id, quarter, jurisdiction, total_km, paid_liters,
       CASE WHEN quarter_km > 0 THEN quarter_liters * (total_km / quarter_km) ELSE 0 END AS taxable_liters,
       round(taxable_liters - paid_liters, 6) AS net_liters, rate_per_liter, net_liters * rate_per_liter AS tax_due
FROM (
    SELECT *,
           sum(total_km) OVER (PARTITION BY vehicle_id, quarter) AS quarter_km,
           sum(paid_liters) OVER (PARTITION BY vehicle_id, quarter) AS quarter_liters,
           (SELECT rate_per_liter FROM fuel_tax_rates r
            WHERE r.jurisdiction = line.jurisdiction AND valid_from <= first_day
            ORDER BY valid_from DESC, rate_id DESC LIMIT 1) AS rate_per_liter
    FROM (
        SELECT vehicle_id, quarter, date_trunc('quarter', on_day) AS first_day, jurisdiction,
               sum(km) AS total_km, sum(liters) AS paid_liters
        FROM jurisdiction_facts
        WHERE on_day IS NOT NULL
        GROUP BY ALL
    ) line
)
