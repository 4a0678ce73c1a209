-- One nested document per region and thousand numbers.
SELECT region, (number - (number % 1000 + 1000) % 1000) // 1000 AS block, count(*) AS entry_count,
    to_json({
        'region': region, 'sequence': list({'number': number, 'word': word} ORDER BY number)
    })::TEXT AS document
FROM counting_words
GROUP BY region, block
