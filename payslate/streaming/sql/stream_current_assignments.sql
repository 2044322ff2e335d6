SELECT DISTINCT ON (ternro, tenro) ternro, tenro, estrnro, htetdesde, htethasta
FROM his_estructura
WHERE ternro IS NOT NULL AND tenro IS NOT NULL AND estrnro IS NOT NULL AND htetdesde IS NOT NULL
ORDER BY ternro, tenro, htetdesde DESC, estrnro DESC, htethasta DESC NULLS FIRST
