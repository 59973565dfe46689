WITH
{annotated}
SELECT review_id, customer_id, review_date, firstname, lastname, order_count, product_name, followup_reason,
    concat(
        'Our customer named ', firstname, ' ', lastname, ' who ordered ', order_count,
        ' articles this year was unhappy about ', product_name, ' specifically due to ', followup_reason,
        '. Provide an empathetic message I can send to my customer including the offer to have a call with the ',
        'relevant product manager to leave feedback. I want to win back their favour and I do not want the ',
        'customer to churn'
    ) AS prompt,
    md5(prompt) AS response_draft
FROM (SELECT review_id FROM reviews) JOIN annotated USING (review_id) JOIN review_customers USING (customer_id)
WHERE followup = 'Y'
