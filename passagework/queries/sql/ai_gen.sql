SELECT customer_id,
    'Generate a concise, cheerful email title for a summer sale with 20% discount, addressed to ' || firstname AS prompt,
    md5(prompt) AS title
FROM review_customers
