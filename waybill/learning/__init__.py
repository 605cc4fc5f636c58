"""Models trained on order lines: late shipment risk, line profit and customer segmentation."""
