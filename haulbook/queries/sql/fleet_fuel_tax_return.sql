-- uses: quarterly_fuel_tax_return
SELECT quarter, jurisdiction, total_km, paid_liters,
       CASE WHEN quarter_km > 0 THEN quarter_liters * (total_km / quarter_km) ELSE 0 END AS taxable_liters,
       round(taxable_liters - paid_liters, 6) AS net_liters, rate_per_liter, net_liters * rate_per_liter AS tax_due
FROM (
    SELECT quarter, jurisdiction, rate_per_liter, sum(total_km) AS total_km, sum(paid_liters) AS paid_liters,
           sum(sum(total_km)) OVER (PARTITION BY quarter) AS quarter_km,
           sum(sum(paid_liters)) OVER (PARTITION BY quarter) AS quarter_liters
    FROM quarterly_fuel_tax_return
    GROUP BY quarter, jurisdiction, rate_per_liter
)
