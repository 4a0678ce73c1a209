-- One flat collection per region and hundred numbers.
SELECT region, (number - (number % 100 + 100) % 100) // 100 AS block, count(*) AS entry_count,
    to_json(list({'number': number, 'word': word} ORDER BY number))::TEXT AS payload
FROM counting_words
GROUP BY region, block
