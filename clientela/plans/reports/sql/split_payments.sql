-- Tickets with more than one payment.
SELECT company_id, transaction_id, count(*) AS payments,
    string_agg(payment_tender_class, ' + ' ORDER BY payment_tender_class) AS combination,
    count(DISTINCT payment_tender_class) AS tender_classes, sum(paid)::DECIMAL(18, 2) AS paid
FROM payments WHERE company_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
